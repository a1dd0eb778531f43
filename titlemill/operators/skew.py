"""Joins and window operations for skewed data, where one key may hold a large fraction of all rows.

Aggregations need no special handling: partial aggregation shrinks a hot key before the shuffle.
Neither do joins between stored tables, where adaptive query execution splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from titlemill.operators.grouping import approx_quantiles

MAX_ORDER_BLOCKS = 4096


def join_skewed_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to an aggregate with one row per key while allowing Spark to split hot keys.

    An aggregate is already partitioned by its key. Spark would reuse that partitioning, which prevents
    it from splitting skewed partitions on the other side. Rebalancing the small side gives the join its
    own exchange on both sides, and exposes the aggregate's actual size for a broadcast join.
    """
    return df.join(
        aggregate_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def left_join_skewed(
    parents: DataFrame, children: DataFrame, join_key: str
) -> DataFrame:
    """Left join ``parents`` to ``children`` when the children are skewed on the join key.

    Spark cannot split the right side of a left join. It can split an inner join, so unmatched
    parents are found separately by an anti join against the children's distinct keys.
    """
    unmatched = parents.join(
        children.select(join_key).distinct(), join_key, "left_anti"
    )
    return parents.join(children, join_key).unionByName(
        unmatched, allowMissingColumns=True
    )


def top_n_per_key(df: DataFrame, key: str, order_by: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``place``.

    Spark also applies a constant limit on ``row_number`` before the shuffle, so each task shuffles
    at most ``limit`` rows of a hot key.
    """
    ranked = df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS place"
    )
    return ranked.filter(f"place <= {int(limit)}")


def with_order_block(
    df: DataFrame, position_expr: str, blocks: int | None = None
) -> DataFrame:
    """Add a ``block`` column that buckets rows into ascending, evenly sized ranges of a numeric position.

    A window partitioned by key and block processes one range of the key's rows instead of all of them.
    The boundaries are quantiles, by default several per shuffle partition.
    """
    if blocks is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        blocks = min(4 * num_partitions, MAX_ORDER_BLOCKS)
    with_position = df.selectExpr("*", f"double({position_expr}) AS _position")
    probabilities = [i / blocks for i in range(1, blocks)]
    ((_, bounds),) = approx_quantiles(
        with_position, "_position", probabilities, accuracy=4 * blocks
    ).collect()
    splits = [float("-inf"), *sorted(set(bounds or [0.0])), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol="block")
    return bucketizer.transform(with_position).selectExpr(
        "* EXCEPT (_position, block)", "int(block) AS block"
    )


def with_next_value(
    bucketed_df: DataFrame, key: str, order_by: Sequence[str], value_expr: str
) -> DataFrame:
    """Add ``next``, which is ``lead(value_expr)`` within each key, to the output of ``with_order_block``.

    For most rows, the next row is in the same block. Only the first and last rows of each block
    go into a window partition that spans the whole key.
    """

    def over_clause(block_expr: str) -> str:
        return f"OVER (PARTITION BY {key}, {block_expr} ORDER BY {', '.join(order_by)})"

    flagged = bucketed_df.selectExpr(
        "*",
        f"lead({value_expr}) {over_clause('block')} AS _next",
        f"lag(block) {over_clause('block')} IS NULL AS _opens",
        f"lead(block) {over_clause('block')} IS NULL AS _closes",
    )
    boundary_window = over_clause("IF(_opens OR _closes, NULL, block)")
    return flagged.selectExpr(
        *bucketed_df.columns,
        f"IF(_closes, lead({value_expr}) {boundary_window}, _next) AS next",
    )
