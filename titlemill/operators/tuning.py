"""Tuning helpers for stages dominated by text processing rather than reads or shuffles."""

from pyspark.sql import DataFrame, SparkSession


def repartition_small_scan(
    df: DataFrame, *partition_cols: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition a plain scan by the given columns if its splits would leave at least half the cores idle.

    Spark sizes splits by compressed bytes, so even a small input can take seconds of text processing.
    With enough splits, as in any large table, nothing is shuffled. A stream has no splits yet, so
    pass a batch ``scan`` of its files to measure instead.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (df if scan is None else scan).rdd.getNumPartitions()
    return (
        df.repartition(num_cores, *partition_cols)
        if 2 * num_splits <= num_cores
        else df
    )


def estimate_task_count(
    spark: SparkSession, total_bytes: int, max_task_bytes: int
) -> int:
    """Return a task count that gives each task at most ``max_task_bytes`` and each core at least one task."""
    return max(total_bytes // max_task_bytes + 1, spark.sparkContext.defaultParallelism)


def with_pushdown_barrier(df: DataFrame, *exprs: str) -> DataFrame:
    """Add expensive aliased expressions as columns, blocking predicate pushdown on them.

    Pushing down a filter on a projected column duplicates the column's expression. A filter on a
    generator's output cannot be pushed down, so the columns are produced by a single-row generator.
    """
    return df.selectExpr("*", f"inline(array(struct({', '.join(exprs)})))")
