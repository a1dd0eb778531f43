"""Count title pairs and co-occurrences across deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.operators.grouping import summarise
from titlemill.operators.tuning import estimate_task_count
from titlemill.plans.cleaning.lines import (
    RELATED_CELLS,
    clean_title_rows,
    deduplicate_lines,
)
from titlemill.sources.datasets import LINE_KEY, PAIR
from titlemill.storage.workspace import materialise_with_metrics, only_result_kept

# Target bytes of pairs generated or counted per task, and the memory overhead per pair excluding its text.
TASK_PAIR_BYTES = 128 * 2**20
_PAIR_OVERHEAD = 64
# Sizes are estimated per title hash slot, so the set of skewed keys is always small enough to broadcast.
_HASH_SLOTS = 2**16


def count_title_pairs(title_rows: DataFrame) -> DataFrame:
    """Count the lines and files containing each distinct (job title, related title) pair."""
    lines = deduplicate_lines(
        clean_title_rows(title_rows), "title AS job_title", "related"
    )
    mentions = lines.selectExpr(
        "*", "explode(array_distinct(related)) AS related_title"
    )
    per_file = summarise(mentions, by=[*PAIR, "file_id"], lines="count(*)")
    return summarise(per_file, by=PAIR, lines="sum(lines)", files="count(*)")


def count_cooccurrences(title_rows: DataFrame, min_lines: int = 3) -> DataFrame:
    """Return related titles that co-occur on at least ``min_lines`` lines, with pair and per-title counts.

    Pairs are generated from the ten cells within each row, so cost is linear in the number of lines.
    Self-pairs provide the per-title line counts in the same pass.
    """
    lines = deduplicate_lines(
        title_rows,
        f"sort_array(array_distinct(array_remove({RELATED_CELLS}, ''))) AS listed",
    )
    frequent_pairs = _find_frequent_pairs(lines, min_lines)

    # All join inputs reuse one aggregation. A filter on the titles would be pushed down and force recomputation.
    title_counts = frequent_pairs.filter("own_lines IS NOT NULL").selectExpr(
        "title_a AS title", "own_lines"
    )
    return (
        frequent_pairs.filter("lines_both IS NOT NULL")
        .join(title_counts.alias("a"), F.expr("title_a = a.title"))
        .join(title_counts.alias("b"), F.expr("title_b = b.title"))
        .selectExpr(
            "title_a",
            "title_b",
            "lines_both",
            "a.own_lines AS lines_a",
            "b.own_lines AS lines_b",
        )
    )


def _find_frequent_pairs(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return the pairs ``title_a <= title_b`` that appear in ``listed`` on at least ``min_lines`` lines.

    The line count is in ``lines_both``, or in ``own_lines`` for self-pairs.

    Spark sizes tasks by the input lines, but the exploded pairs are many times larger, so the partition
    count is derived from their estimated size. Each title is shuffled with the rest of its list to a task
    that generates and counts its pairs and drops the infrequent ones. Skewed titles are salted into
    buckets (``share``), whose partial counts must all be kept until the final aggregation.
    """
    salted = _materialise_salted_lists(lines)
    slot_sizes = summarise(
        _explode_pair_prefixes(salted), by="slot", weight="sum(weight)"
    )
    slots, metrics = materialise_with_metrics(slot_sizes, weight="sum(weight)")
    num_partitions = estimate_task_count(
        lines.sparkSession, total_bytes := metrics.get("weight") or 0, TASK_PAIR_BYTES
    )
    bucket_bytes = total_bytes // (4 * num_partitions) + 1
    skewed_slots = slots.selectExpr(
        "slot", f"weight div {bucket_bytes} + 1 AS shares"
    ).filter("shares > 1")

    prefixes = _explode_pair_prefixes(salted.repartition(num_partitions, "salt")).join(
        F.broadcast(skewed_slots), "slot", "left"
    )
    partitioned = prefixes.selectExpr(
        "title_a", "pmod(salt, shares) AS share", "later"
    ).repartition(num_partitions, "title_a", "share")
    pairs = partitioned.selectExpr(
        "title_a", "share", "explode_outer(array_append(later, title_a)) AS title_b"
    )
    partial_counts = (
        pairs.groupBy(*pairs.columns)
        .count()
        .filter(f"count >= {min_lines} OR share IS NOT NULL")
    )
    pair_key = ("title_a", "title_b")
    # Titles are never null, but without this filter each join would infer its own and prevent exchange reuse.
    shuffled = (
        partial_counts.filter("title_a IS NOT NULL AND title_b IS NOT NULL")
        .drop("share")
        .repartition(num_partitions, *pair_key)
    )
    return summarise(
        shuffled,
        by=pair_key,
        lines_both="sum(count) FILTER (WHERE title_a != title_b)",
        own_lines="sum(count) FILTER (WHERE title_a = title_b)",
    ).filter(f"coalesce(lines_both, own_lines) >= {min_lines}")


@only_result_kept
def _materialise_salted_lists(lines: DataFrame) -> DataFrame:
    """Materialise each line's ``listed`` titles with a ``salt`` for repartitioning."""
    return lines.selectExpr("listed", f"hash({', '.join(LINE_KEY)}) AS salt")


def _explode_pair_prefixes(lines: DataFrame) -> DataFrame:
    """Explode to one row per title, with its ``later`` titles, hash ``slot`` and estimated pair bytes (``weight``)."""
    pair_bytes = f"{_PAIR_OVERHEAD} + 2L * octet_length(concat_ws('', listed)) div greatest(size(listed), 1)"
    with_sizes = lines.selectExpr("*", f"{pair_bytes} AS pair_bytes")
    return with_sizes.selectExpr("*", "posexplode(listed) AS (n, title_a)").selectExpr(
        "salt",
        "title_a",
        "slice(listed, n + 2, size(listed)) AS later",
        f"pmod(xxhash64(title_a), {_HASH_SLOTS}) AS slot",
        "(size(listed) - n) * pair_bytes AS weight",
    )
