"""Surrogate key generation that runs in parallel, without a single-partition window."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.storage.workspace import materialise

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def highest_id(df: DataFrame, column: str = "id") -> int:
    """Return the maximum id, or 0 if there are no rows."""
    return df.selectExpr(f"coalesce(max(`{column}`), 0)").collect()[0][0]


def with_unique_ids(df: DataFrame, column: str = "id") -> DataFrame:
    """Add positive, unique ids that may have gaps. Requires no shuffle or second pass.

    The ids are non-deterministic until written: write the result once and read it back for further use.
    """
    return df.withColumn(column, F.expr("monotonically_increasing_id() + 1"))


def with_ids_above(
    df: DataFrame, existing_df: DataFrame, column: str = "id"
) -> DataFrame:
    """Add positive, sequential ids that continue from the maximum id of an existing table."""
    return with_serial_ids(df, max(highest_id(existing_df, column), 0), column)


def with_serial_ids(df: DataFrame, after: int = 0, column: str = "id") -> DataFrame:
    """Add consecutive ids from ``after + 1`` to ``after + n``, following the order of sorted input.

    Rows are numbered within each partition and materialised, so that a task retry cannot change
    the numbering. Each partition's numbers are then offset by the row count of the preceding
    partitions. The offset lookup has one entry per partition.
    """
    numbered = materialise(df.withColumn("_place", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_task", F.shiftright("_place", _ROW_BITS))
    partition_sizes = sorted(numbered.groupBy("_task").count().collect())
    start_ids = accumulate((size for _, size in partition_sizes), initial=after + 1)
    offsets = {
        partition: start - (partition << _ROW_BITS)
        for (partition, _), start in zip(partition_sizes, start_ids)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition, 0)}L"
        for partition in range(max(offsets, default=0) + 1)
    )
    serial_id = F.expr(f"_place + array({offsets_sql})[CAST(_task AS int)]")
    return numbered.withColumn(column, serial_id).drop("_place", "_task")
