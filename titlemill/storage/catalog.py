"""Register Parquet data in the Spark catalog so that it can be queried by name.

Each part of a table is an external table with the declared schema, and the table itself is a view over its current
parts. The view is replaced atomically. Its properties list its columns and parts, and mark it as owned by titlemill.
"""

import hashlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import SparkSession

from titlemill.functions.quoting import sql_name, sql_text
from titlemill.storage import files

_COLUMNS = "titlemill.columns"
_PARTS = "titlemill.parts"


def normalise_namespace(namespace: str) -> str:
    """Trim and lower-case a configured namespace, and replace spaces with underscores."""
    return namespace.strip().lower().replace(" ", "_")


def format_columns_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL column list."""
    return ", ".join(
        f"{sql_name(name)} {data_type}" for name, data_type in columns.items()
    )


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {sql_name(namespace)} LOCATION {sql_text(location)}"
    )


def register_table(
    spark: SparkSession,
    namespace: str,
    table: str,
    columns: Mapping[str, str],
    paths: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Create or update a view over the given paths. An existing table of that name must have the same schema."""
    name = sql_name(namespace, table)
    parts = {
        f"{table}_part_{hashlib.sha256(path.encode()).hexdigest()[:16]}": path
        for path in paths
    }
    current_props = _get_owned_table_properties(spark, name)
    target_props = {_COLUMNS: format_columns_ddl(columns), _PARTS: " ".join(parts)}
    if current_props and current_props[_COLUMNS] != target_props[_COLUMNS]:
        raise ValueError(
            f"{name} has the columns {current_props[_COLUMNS]}, not {target_props[_COLUMNS]}, and is left alone"
        )
    if current_props.get(_PARTS) == target_props[_PARTS]:
        return

    registered_parts = set(current_props.get(_PARTS, "").split())
    for part in parts.keys() - registered_parts:
        _create_part_table(
            spark, sql_name(namespace, part), columns, parts[part], partition_by
        )
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {sql_name(column)}"
        for column, data_type in columns.items()
    )
    part_queries = [
        f"SELECT {', '.join(map(sql_name, columns))} FROM {sql_name(namespace, part)}"
        for part in parts
    ]
    properties = ", ".join(
        f"{sql_text(key)} = {sql_text(value)}" for key, value in target_props.items()
    )
    view_query = (
        " UNION ALL ".join(part_queries) or f"SELECT {null_columns} WHERE false"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({properties}) AS {view_query}"
    )
    _drop_part_tables(spark, namespace, registered_parts - parts.keys())


def drop_table(spark: SparkSession, namespace: str, table: str) -> None:
    """Drop a table from the catalog if it exists. Its data files are not deleted."""
    name = sql_name(namespace, table)
    if properties := _get_owned_table_properties(spark, name):
        spark.sql(f"DROP VIEW {name}")
        _drop_part_tables(spark, namespace, properties[_PARTS].split())


def _create_part_table(
    spark: SparkSession,
    name: str,
    columns: Mapping[str, str],
    path: str,
    partition_by: Sequence[str],
) -> None:
    create_sql = f"CREATE TABLE IF NOT EXISTS {name} ({format_columns_ddl(columns)}) USING parquet"
    if partition_by:
        spark.sql(
            f"{create_sql} PARTITIONED BY ({', '.join(map(sql_name, partition_by))}) LOCATION {sql_text(path)}"
        )
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    else:
        spark.sql(f"{create_sql} LOCATION {sql_text(files.escape_glob(path))}")


def _drop_part_tables(
    spark: SparkSession, namespace: str, parts: Iterable[str]
) -> None:
    for part in parts:
        spark.sql(f"DROP TABLE IF EXISTS {sql_name(namespace, part)}")


def _get_owned_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's properties, if it exists. Raise if titlemill does not own it, as it must not be modified."""
    if not spark.catalog.tableExists(name):
        return {}
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    if _COLUMNS not in properties:
        raise ValueError(f"{name} was not created by this job and is left alone")
    return properties
