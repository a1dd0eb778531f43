"""Test helpers for order-independent result comparison, failure injection and Spark config overrides."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from titlemill import queries
from titlemill.storage.tables import Table

QUERIES = list(queries.QUERIES.values())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, registering the referenced Parquet tables in the data directory as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).to_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table | list[tuple]) -> Counter:
    """Return the rows as a multiset, converting lists to tuples and rounding floats to nine significant digits."""

    def normalise(value):
        if isinstance(value, list | tuple):
            return tuple(map(normalise, value))
        return float(f"{value:.9g}") if isinstance(value, float) else value

    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return Counter(map(normalise, result))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} is not {_column_types(expected)}"
    extra = list(rows(actual) - rows(expected))
    missing = list(rows(expected) - rows(actual))
    assert (
        not extra and not missing
    ), f"extra rows {extra[:3]!r:.600}, lacking rows {missing[:3]!r:.600}"


def create_df(spark, table: Table, records: list[tuple]) -> DataFrame:
    """Create a DataFrame from records using the table's schema."""
    return spark.createDataFrame(records, table.ddl)


class Stop(Exception):
    """Raised to simulate a process crash in the middle of a job."""


def inject_failure(target_class: type, method_name: str):
    """Return a context manager that patches the given method to raise Stop."""
    return mock.patch.object(target_class, method_name, side_effect=Stop)


@contextmanager
def settings(spark, values: dict[str, object]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]
