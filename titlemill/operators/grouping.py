"""Aggregations written as SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A single task merges the quantile digests of all partitions, so cap their number.
_MAX_DIGESTS = 2048


def summarise(
    rows: DataFrame, /, by: str | Sequence[str], **aggregates: str
) -> DataFrame:
    """Group by the ``by`` expressions and compute one column per named aggregate."""
    keys = [by] if isinstance(by, str) else by
    agg_columns = (
        F.expr(f"{aggregate} AS `{name}`") for name, aggregate in aggregates.items()
    )
    return rows.groupBy(*map(F.expr, keys)).agg(*agg_columns)


def approx_quantiles(
    rows: DataFrame, value_expr: str, probabilities: Sequence[float], accuracy: int
) -> DataFrame:
    """Return one row with the non-null count ``n`` and ``quantiles`` with a rank error of at most ``n / accuracy``."""
    probabilities_sql = ", ".join(f"{probability}D" for probability in probabilities)
    agg_exprs = (
        f"count({value_expr}) AS n",
        f"percentile_approx({value_expr}, array({probabilities_sql}), {accuracy}) AS quantiles",
    )
    return rows.coalesce(_MAX_DIGESTS).selectExpr(*agg_exprs)


def first_value(value_expr: str, order_by: str) -> str:
    """Build a SQL aggregate for the first non-null value by ``order_by``. Spark's ``first`` is unordered."""
    return f"min_by({value_expr}, IF({value_expr} IS NULL, NULL, {order_by}))"


def last_value(value_expr: str, order_by: str) -> str:
    """Build a SQL aggregate for the last non-null value by ``order_by``."""
    return f"max_by({value_expr}, IF({value_expr} IS NULL, NULL, {order_by}))"
