"""Read landing folders as DataFrames of drops.

Spark's file sources skip empty files and names that start with ``.`` or ``_``, and cannot read
arbitrary byte ranges. Tasks therefore list and read landing folders directly through PyArrow filesystems.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from titlemill.operators.tasks import ship_package
from titlemill.sources.datasets import DROPPED_FILES
from titlemill.storage import files
from titlemill.storage.workspace import (
    delete_materialised,
    materialise,
    generate_unique_name,
)

# Files up to this size are read into one row; larger files are read in chunks of about this size.
CHUNK_BYTES = 8 * 2**20
# Target maximum input size per read task.
MAX_BYTES_PER_TASK = 128 * 2**20

_LISTING_SCHEMA = pa.struct(
    {
        "file_path": "string",
        "is_directory": "bool",
        "size_bytes": "int64",
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def resolve_arrow_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and the path within it."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", qualified_path
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def list_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List a folder's entries as drops without id or text. If ``folder`` is a file, its ``file_path`` is empty.

    The listing is recomputed each time the result is evaluated.
    """
    ship_package(spark)

    def list_entries(folders: DataFrame, below: bool) -> DataFrame:
        return folders.mapInArrow(
            partial(_list_file_batches, files.qualify_path(spark, folder), below),
            from_arrow_type(_LISTING_SCHEMA),
        )

    listing = list_entries(
        spark.range(1, numPartitions=1).selectExpr("'' AS file_path"), below=False
    )
    if recursive:
        subfolders = listing.where("is_directory").repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
        listing = listing.union(list_entries(subfolders, below=True))
    return listing.selectExpr("*", "current_timestamp() AS landed_at")


def split_into_fixed_size_spans(listing: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each file into one row per byte range ``[start, stop)``. An empty file produces one row."""
    start_offsets = listing.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(size_bytes - 1, 0L), {chunk_bytes}L)) AS start",
    )
    return start_offsets.selectExpr(
        "*", f"least(start + {chunk_bytes}, size_bytes) AS stop"
    )


def compute_read_task_count(spark: SparkSession, spans: int, total_bytes: int) -> int:
    """Return the task count needed to stay within ``MAX_BYTES_PER_TASK`` and, given enough spans, use every core."""
    return max(
        total_bytes // MAX_BYTES_PER_TASK + 1,
        min(spans, spark.sparkContext.defaultParallelism),
    )


def read_spans(
    folder: str,
    spans: DataFrame,
    result: pa.Field = pa.field("content", pa.binary()),
    digest: Callable[[bytes, int], object] = lambda content, start: content,
    tasks: int | None = None,
) -> DataFrame:
    """Add a column with each span's bytes, optionally transformed by ``digest``. Only files in ``spans`` are opened.

    The value is null if ``stop`` is null, or if the file is unreadable or has changed since it was listed.
    If ``tasks`` is omitted, an extra pass over the spans computes the task count.
    """
    if tasks is None:
        span_count, total_bytes = spans.selectExpr(
            "count(*)", "coalesce(sum(stop - start), 0)"
        ).first()
        tasks = compute_read_task_count(spans.sparkSession, span_count, total_bytes)
    read_partition = partial(
        _read_span_batches,
        files.qualify_path(spans.sparkSession, folder),
        result,
        digest,
    )
    schema = StructType(
        [*spans.schema, StructField(result.name, from_arrow_type(result.type))]
    )
    return spans.repartition(tasks).mapInArrow(read_partition, schema)


class ManagedLandingFolder:
    """A landing folder in shared storage that the current run populates and can therefore safely clear.

    Each incoming batch is stored as one bundle of Parquet files, to avoid writing millions of
    small drops back out as millions of small files.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._name = generate_unique_name("landing")
        self._bundles: list[DataFrame] = []

    def receive(self, drops: DataFrame) -> None:
        """Write a batch of drops to the folder as one bundle."""
        self._bundles.append(
            materialise(DROPPED_FILES.conform(drops), f"{self._name}/bundle")
        )

    def drops(self) -> DataFrame:
        """Return all drops currently in the folder."""
        return reduce(
            DataFrame.union, self._bundles or [DROPPED_FILES.empty(self._spark)]
        )

    def clear(self, processed_drops: DataFrame) -> None:
        """Delete only the bundles in which every ``drop_id`` appears in ``processed_drops``."""
        for bundle in list(self._bundles):
            if (
                bundle.select("drop_id")
                .join(processed_drops, "drop_id", "left_anti")
                .isEmpty()
            ):
                self._bundles.remove(bundle)
                delete_materialised(bundle)


def _get_file_version(info: fs.FileInfo) -> tuple[int, int]:
    """Return the file size and the mtime in microseconds, truncated to millisecond precision to match Hadoop."""
    return info.size or 0, (info.mtime_ns or 0) // 10**6 * 1000


def _list_file_batches(
    folder: str, below: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_filesystem(folder)
    for relative_path in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        path_info = filesystem.get_file_info(f"{root}/{relative_path}".rstrip("/"))
        file_infos = (
            [path_info]
            if path_info.is_file
            else filesystem.get_file_info(fs.FileSelector(path_info.path, below, below))
        )
        for info_batch in batched(file_infos, 10_000):
            entries = [
                (info.path[len(root) + 1 :], not info.is_file, *_get_file_version(info))
                for info in info_batch
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(entries, _LISTING_SCHEMA))


def _read_span_batches(
    folder: str,
    result: pa.Field,
    digest: Callable[[bytes, int], object],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_filesystem(folder)

    def read_byte_range(
        relative_path: str,
        expected_size: int,
        expected_mtime: int,
        start: int,
        stop: int,
    ) -> bytes | None:
        path = f"{root}/{relative_path}".rstrip("/")
        try:
            with filesystem.open_input_file(path) as file:
                content = file.read_at(stop - start, start)
            return (
                content
                if _get_file_version(filesystem.get_file_info(path))
                == (expected_size, expected_mtime)
                else None
            )
        except OSError:
            return None

    for batch in batches:
        version_columns = (
            batch["file_path"],
            batch["size_bytes"],
            batch["modified_at"].cast("int64"),
        )
        spans = zip(
            *(
                column.to_pylist()
                for column in (*version_columns, batch["start"], batch["stop"])
            )
        )
        values, buffered_bytes = [], 0
        for rows_read, (*file_version, start, stop) in enumerate(spans, 1):
            content = (
                None if stop is None else read_byte_range(*file_version, start, stop)
            )
            values.append(None if content is None else digest(content, start))
            buffered_bytes += len(content or b"")
            if buffered_bytes >= CHUNK_BYTES or rows_read == len(batch):
                yield batch[rows_read - len(values) : rows_read].append_column(
                    result, pa.array(values, result.type)
                )
                values, buffered_bytes = [], 0
