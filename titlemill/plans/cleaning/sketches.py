"""Approximate statistics over all deliveries, using fixed-size sketches instead of shuffling values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from titlemill.functions.text import parse_count
from titlemill.functions.times import utc_date
from titlemill.operators.grouping import approx_quantiles, summarise
from titlemill.plans.cleaning.lines import (
    RELATED_CELLS,
    clean_title_rows,
    deduplicate_lines,
)
from titlemill.storage.workspace import materialise_with_metrics

PERCENTILES = (1, 25, 50, 75, 90, 99)

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_DISTINCT_PRECISION = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# The number of values each frequency sketch tracks, and the number of top values it returns.
_TRACKED_VALUES, _REPORTED_VALUES = 10_000, 4_000
# Per-partition sketches are merged into this many groups, whose estimates are then summed.
_MERGE_GROUPS = 128


def estimate_daily_distinct_titles(title_rows: DataFrame) -> DataFrame:
    """Count rows received and estimate distinct titles and related titles per arrival day.

    The row with a null ``day`` is the grand total, computed from the union of the daily sketches.
    """
    # Hash the values first, because the sketch ignores empty strings.
    exploded = clean_title_rows(
        title_rows, f"{utc_date('landed_at')} AS day"
    ).selectExpr(
        "day",
        "xxhash64(title) AS title",
        "posexplode_outer(related) AS (n, related_title)",
    )
    is_first_in_line = "coalesce(n, 0) = 0"
    daily_sketches = summarise(
        exploded.selectExpr(
            "day",
            f"IF({is_first_in_line}, title, NULL) AS title",
            "IF(n >= 0, xxhash64(related_title), NULL) AS related_title",
        ),
        by="day",
        received="count(title)",
        titles=f"hll_sketch_agg(title, {_DISTINCT_PRECISION})",
        related=f"hll_sketch_agg(related_title, {_DISTINCT_PRECISION})",
    )
    grand_total = daily_sketches.selectExpr(
        "date(NULL)",
        "coalesce(sum(received), 0)",
        "hll_union_agg(titles, true)",
        "hll_union_agg(related, true)",
    )
    return daily_sketches.union(grand_total).selectExpr(
        "day",
        "received AS rows_received",
        "hll_sketch_estimate(titles) AS titles",
        "hll_sketch_estimate(related) AS related",
    )


def estimate_count_quantiles(
    title_rows: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of the lines' valid counts, and the exact number ``n`` of valid counts."""
    counts = deduplicate_lines(title_rows, f"{parse_count('pdl_count')} AS pdl_count")
    summary = approx_quantiles(
        counts,
        "pdl_count",
        [percent / 100 for percent in percentiles],
        _QUANTILE_ACCURACY,
    )
    return summary.selectExpr(
        "n", "posexplode(quantiles) AS (i, pdl_count)"
    ).selectExpr(
        f"array({', '.join(map(str, percentiles))})[i] AS pct", "n", "pdl_count"
    )


def estimate_frequent_related(
    title_rows: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the related titles estimated to account for at least ``min_share`` of all mentions.

    The estimation error is below 0.05% of all mentions. With the default threshold, a title with 0.2%
    of mentions is therefore always reported, and one with less than 0.1% never is.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError("share must lie between 0.001 and 1")
    mentions = title_rows.selectExpr(f"explode({RELATED_CELLS}) AS related_title")
    top_k_per_group = summarise(
        mentions.selectExpr(
            "*", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        ),
        by="merge_group",
        leaders=f"approx_top_k(related_title, {_REPORTED_VALUES}, {_TRACKED_VALUES})",
        mentions="count(*)",
    )
    groups, metrics = materialise_with_metrics(
        top_k_per_group, mentions="coalesce(sum(mentions), 0)"
    )
    return summarise(
        groups.selectExpr("inline(leaders) AS (related_title, mentions)"),
        by="related_title",
        mentions="sum(mentions)",
        total_mentions=f"{metrics['mentions']}L",
    ).filter(f"mentions >= {min_share}D * total_mentions")
