"""Atomic multi-table updates on Parquet, using the write-audit-publish pattern.

Plain Parquet has no transactions. A job therefore writes its rows to new folders (*parts*), validates
them, and then publishes a small manifest that lists the parts of every table. Readers use the latest
manifest, so they see all of a transaction or none of it, and an interrupted job leaves only
unreferenced parts. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any, ClassVar, Self
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from titlemill.functions.quoting import sql_name
from titlemill.storage import catalog, files
from titlemill.storage.workspace import (
    generate_temp_path,
    run_concurrently,
    generate_unique_name,
)

# When a table has this many parts, the next append compacts the smaller half of them into one.
MAX_PARTS = 32


class ConcurrentChangeError(RuntimeError):
    """Another job published first. None of this transaction's writes are visible, so it is safe to retry."""


class SchemaError(ValueError):
    """A table's stored schema differs from the declared one. Reads and appends are rejected."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and declared schema, which maps column names to Spark SQL types.

    ``fold`` enables merge-on-read for tables maintained by streams. It is an aggregation that returns one
    row per key and can be reapplied to its own output, so an upsert only needs to append.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    compression: str = "snappy"
    fold: Callable[[DataFrame], DataFrame] | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return catalog.format_columns_ddl(self.columns)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to their declared types."""
        casts = (
            f"CAST({sql_name(name)} AS {data_type}) AS {sql_name(name)}"
            for name, data_type in self.columns.items()
        )
        return rows.selectExpr(*casts)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from joins and unions."""
        null_columns = (
            f"CAST(NULL AS {data_type}) AS {sql_name(name)}"
            for name, data_type in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")


@dataclass
class Snapshot:
    """A set of tables as of one version.

    ``marks`` holds small metadata values published with the data, such as a stream's last committed
    batch. ``schemas`` holds the schema that each table was written with.
    """

    home: TableSet
    version: int
    parts: dict[str, list[str]]
    marks: dict[str, Any]
    schemas: dict[str, str] = field(default_factory=dict)

    def paths(self, table: Table) -> list[str]:
        """Validate the table's schema and return the paths of its parts."""
        if (stored_ddl := self.schemas.get(table.name, table.ddl)) != table.ddl:
            raise SchemaError(
                f"{table.name} in {self.home.folder} has the columns {stored_ddl}, not {table.ddl}"
            )
        return self.parts.get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        """Read all rows of a table. The result is empty if the table was never written."""
        rows = self.read_parts(table, self.paths(table))
        if table.fold and len(self.paths(table)) > 1:
            return table.conform(table.fold(rows))
        return rows

    def not_in(self, table: Table, rows: DataFrame, *key: str) -> DataFrame:
        """Return the rows whose key is not in the table (anti join)."""
        return (
            rows.join(self.read(table), list(key), "left_anti")
            if self.paths(table)
            else rows
        )

    def read_parts(self, table: Table, paths: list[str]) -> DataFrame:
        """Read the given parts of a table."""
        if not paths:
            return table.empty(self.home.spark)
        reader = self.home.spark.read.schema(table.ddl)
        escaped_paths = [files.escape_glob(path) for path in paths]
        if not table.partition_by:
            return reader.parquet(*escaped_paths)
        reader.option("basePath", f"{self.home.folder}/{table.name}")
        return reader.parquet(*escaped_paths).select(*table.columns)


class Change(Snapshot):
    """The unpublished next version. It reads its own writes, which other readers cannot see yet."""

    def write(
        self,
        *,
        append: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Append to some tables and replace the contents of others. All writes run concurrently."""
        retained_paths = {table: self._compacted(table) for table in append or ()}
        rows = {**(append or {}), **(replace or {})}
        writes = (partial(self._write, table, df) for table, df in rows.items())
        for table, path in zip(rows, run_concurrently(self.home.spark, *writes)):
            self.parts[table.name] = [*retained_paths.get(table, ()), path]
            self.schemas[table.name] = table.ddl

    def delete(self, table: Table, keys_to_delete: DataFrame, *key: str) -> None:
        """Delete the rows with the given keys. Only parts that contain matching rows are rewritten."""
        paths = self.paths(table)
        if not paths:
            return
        matched_parts = (
            self._numbered(table, paths)
            .join(keys_to_delete, list(key), "left_semi")
            .select("_part")
            .distinct()
        )
        affected_paths = [paths[index] for (index,) in matched_parts.collect()]
        if affected_paths:
            rewritten_path = self._write(
                table,
                self.read_parts(table, affected_paths).join(
                    keys_to_delete, list(key), "left_anti"
                ),
            )
            self.parts[table.name] = [
                *(path for path in paths if path not in affected_paths),
                rewritten_path,
            ]

    def highest_id(self, table: Table, column: str = "id") -> int:
        """Return the highest id in use, or 0. Each part's maximum is cached in ``marks`` to avoid rescanning it."""
        cache_key = f"highest {table.name}.{column}"
        paths = self.paths(table)
        max_ids = self.marks.get(cache_key, {})
        if uncached_paths := [path for path in paths if path not in max_ids]:
            new_max_ids = (
                self._numbered(table, uncached_paths)
                .groupBy("_part")
                .max(column)
                .collect()
            )
            max_ids = max_ids | {
                uncached_paths[index]: max_id for index, max_id in new_max_ids
            }
        self.marks[cache_key] = {path: max_ids.get(path) for path in paths}
        return max(
            (max_id for max_id in self.marks[cache_key].values() if max_id is not None),
            default=0,
        )

    def written(self, table: Table) -> DataFrame:
        """Read the rows of the table's latest write back from storage."""
        return self.read_parts(table, self.paths(table)[-1:])

    def clear_all(self) -> None:
        """Truncate all tables."""
        self.parts.clear()
        self.marks.clear()
        self.schemas.clear()

    def copy_from(self, table: Table, path: str) -> None:
        """Replace a table with a copy of existing Parquet data, which must not change afterwards.

        Parts are immutable, so data on the same file system can be referenced instead of copied.
        """
        spark = self.home.spark
        path = files.qualify_path(spark, path)
        if table.partition_by or urlsplit(path)[:2] != urlsplit(self.home.folder)[:2]:
            self.write(
                replace={
                    table: spark.read.schema(table.ddl).parquet(files.escape_glob(path))
                }
            )
        else:
            self.parts[table.name], self.schemas[table.name] = [path], table.ddl

    def publish(self) -> Snapshot:
        """Commit all writes atomically, failing if another job has published in the meantime."""
        table_set, version = self.home, self.version + 1
        manifest = json.dumps(
            {
                "version": version,
                "parts": self.parts,
                "marks": self.marks,
                "schemas": self.schemas,
            }
        )
        try:
            files.create_file_atomically(
                table_set.spark, table_set.listing_path(version), manifest.encode()
            )
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"{table_set.folder} is past version {self.version}"
            ) from error
        snapshot = Snapshot(table_set, **json.loads(manifest))
        table_set.show(snapshot)
        return snapshot

    def _numbered(self, table: Table, paths: list[str]) -> DataFrame:
        parts = (
            self.read_parts(table, [path]).selectExpr("*", f"{index} AS _part")
            for index, path in enumerate(paths)
        )
        return reduce(DataFrame.union, parts)

    def _compacted(self, table: Table) -> list[str]:
        paths = self.paths(table)
        if len(paths) < MAX_PARTS:
            return paths
        paths_by_size = sorted(paths, key=partial(files.total_bytes, self.home.spark))
        small_parts = paths_by_size[: MAX_PARTS // 2]
        large_parts = paths_by_size[MAX_PARTS // 2 :]
        return [*large_parts, self._write(table, self.read_parts(table, small_parts))]

    def _write(self, table: Table, rows: DataFrame) -> str:
        # The "p" prefix stops Spark from inferring a numeric type for the partition value.
        path = f"{self.home.folder}/{table.name}/part=p{uuid.uuid4().hex[:16]}"
        table.conform(table.fold(rows) if table.fold else rows).write.parquet(
            path,
            partitionBy=list(table.partition_by) or None,
            compression=table.compression,
        )
        return path


class TableSet:
    """A folder of tables that are published together. Supports one writer at a time.

    If a namespace is set, the tables in ``shown`` can also be queried through the catalog.
    """

    shown: ClassVar[tuple[Table, ...]] = ()

    def __init__(self, spark: SparkSession, folder: str, namespace: str | None = None):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.namespace = namespace and catalog.normalise_namespace(namespace)
        self._seen_version = 0

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty table set in a new folder in the shared scratch space."""
        return cls(spark, generate_temp_path(spark, cls.__name__.lower()))

    def in_own_namespace(self) -> Self:
        """Return the same tables under a namespace unique to this run."""
        return type(self)(
            self.spark, self.folder, generate_unique_name(type(self).__name__)
        )

    def current(self) -> Snapshot:
        """Return the latest published snapshot. Reads from one snapshot are consistent across tables."""
        return Snapshot(self, **self._newest_listing())

    def snapshot(self, manifest_path: str) -> Snapshot:
        """Load a snapshot from a manifest path relative to this folder, such as ``versions/000000000003.json``."""
        return Snapshot(
            self,
            **json.loads(files.read_text(self.spark, f"{self.folder}/{manifest_path}")),
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest published snapshot."""
        return self.current().read(table)

    def begin(self) -> Change:
        """Begin a transaction for the next version."""
        return Change(self, **self._newest_listing())

    def replace(self, content: Mapping[Table, DataFrame]) -> Snapshot:
        """Replace the contents of the given tables and publish the result."""
        txn = self.begin()
        txn.write(replace=content)
        return txn.publish()

    def show(self, snapshot: Snapshot | None = None) -> None:
        """Register the namespace and its tables in the catalog if missing, and point them at the published data.

        Publishing does this automatically. A new session must call it if its catalog is not persistent.
        """
        if not self.namespace:
            return
        snapshot = snapshot or self.current()
        catalog.create_namespace(self.spark, self.namespace, f"{self.folder}/namespace")
        for table in self.shown:
            paths = snapshot.paths(table)
            catalog.register_table(
                self.spark,
                self.namespace,
                table.name,
                table.columns,
                paths,
                table.partition_by,
            )

    def listing_path(self, version: int) -> str:
        """Return the path of a version's manifest."""
        return f"{self.folder}/versions/{version:012d}.json"

    def _newest_listing(self) -> dict[str, Any]:
        """Load the latest manifest. Versions are consecutive, so exponential search avoids a directory listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self.listing_path(version))

        latest_version, step = self._seen_version, 1
        while not is_missing(latest_version + step):
            latest_version = latest_version + step
            step = 2 * step
        latest_version += bisect_left(
            range(latest_version + 1, latest_version + step), True, key=is_missing
        )
        self._seen_version = latest_version
        if not latest_version:
            return {"version": 0, "parts": {}, "marks": {}}
        return json.loads(
            files.read_text(self.spark, self.listing_path(latest_version))
        )
