"""Exact similarity joins that use selective blocking keys to avoid a cross join."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from titlemill.operators.grouping import summarise
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.storage.workspace import materialise, materialise_with_metrics

# Number of hash buckets used to order items of similar frequency.
_HASH_BUCKETS = 64
# Maximum items per blocking key, and the candidate pairs that extending a key must save per new key.
KEY_ITEMS, PAIRS_PER_KEY = 3, 4


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Find the pairs ``a < b`` of distinct strings that differ by one character insertion or substitution.

    The join keys are each string's single-character deletion variants. Two strings differ by a
    substitution if and only if they share a variant at the same position, and by an insertion if and
    only if one is a variant of the other, so every key match is a result. Only hashes are shuffled,
    and the strings are compared at the end to rule out collisions.
    """
    hashed = texts.toDF("text").selectExpr("text", "xxhash64(text) AS key")
    variants = hashed.selectExpr(
        "*", "explode(sequence(0, length(text))) AS gap"
    ).selectExpr(
        "key", "gap", "IF(gap = 0, key, xxhash64(overlay(text, '', gap, 1))) AS rest"
    )
    # Nearly all variants are unique. Filtering those out first keeps the joins small.
    counted = variants.selectExpr("*", "count(*) OVER (PARTITION BY rest) AS sharers")
    shared = materialise(counted.filter("sharers > 1 AND gap > 0").drop("sharers"))

    substitutions = shared.join(
        shared.toDF("other_key", "gap", "rest"), ["rest", "gap"]
    ).filter("key < other_key")
    return (
        substitutions.select("key", "other_key")
        .union(shared.select("key", "rest"))
        .join(hashed.toDF("other", "other_key"), "other_key")
        .join(hashed, "key")
        .filter("levenshtein(text, other, 1) = 1")
        .selectExpr("least(text, other) AS a", "greatest(text, other) AS b")
        .distinct()
    )


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs ``a < b`` of sets whose Jaccard ``similarity`` is at least ``threshold``.

    ``members`` holds distinct (set name, item) rows. This is a prefix-filter join (Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008): with items ordered by ascending
    frequency, two similar sets must share an item in their prefixes. Sets are joined only on prefix
    items, so a very frequent item generates candidates only among sets that contain little else.
    If there are many such sets, they are joined on their first two or three shared items
    instead. No set is ever collected into a single row or task.
    """
    ranked = materialise(rank_shared_items(members.toDF("name", "item"), min_size))
    candidates = find_candidate_pairs(build_blocking_keys(ranked, threshold), threshold)
    items = ranked.select("name", "item")
    intersections = candidates.join(items.toDF("a", "item"), "a").join(
        items.toDF("b", "item"), ["b", "item"]
    )
    similar = summarise(intersections, by=candidates.columns, shared="count(*)").filter(
        _meets_jaccard_threshold("shared", threshold)
    )
    return similar.selectExpr(
        "least(a, b) AS a",
        "greatest(a, b) AS b",
        "shared",
        "shared / (size_a + size_b - shared) AS similarity",
    )


def rank_shared_items(members: DataFrame, min_size: int) -> DataFrame:
    """Return the rows whose item occurs in multiple sets, with the set's ``size`` and the item's ``rank``."""
    set_sizes = summarise(members, by="name", size="count(*)").filter(
        f"size >= {min_size}"
    )
    item_counts = summarise(members, by="item", sharers="count(*)").filter(
        "sharers > 1"
    )
    rank_expr = f"int(4 * log2(sharers)) * {_HASH_BUCKETS} + pmod(hash(item), {_HASH_BUCKETS}) AS rank"
    return join_skewed_aggregate(
        join_skewed_aggregate(members, set_sizes, "name"),
        item_counts.selectExpr("item", rank_expr),
        "item",
    )


def build_blocking_keys(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each set's blocking keys as rows of ``key``, ``name``, ``size`` and ``remaining``.

    ``remaining`` is the maximum possible overlap if the key's items are the first shared items.
    """
    min_overlap_expr = f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    ranks = summarise(ranked, by=["name", "size", "rank"], items="count(*)").selectExpr(
        "name",
        "rank",
        f"{min_overlap_expr} AS least",
        "sum(items) OVER (PARTITION BY name ORDER BY rank DESC) AS remaining",
    )
    prefixes = ranked.join(
        ranks.filter(f"remaining + {KEY_ITEMS - 1} >= least"), ["name", "rank"]
    )
    prefixes = materialise(
        prefixes.selectExpr(
            "name", "size", "least", "struct(rank, item) AS last", "remaining"
        )
    )
    next_items = prefixes.selectExpr("name", "last AS next", "remaining AS from_next")

    keys = prefixes.filter("remaining >= least").selectExpr(
        "xxhash64(last.item) AS key", "*"
    )
    final_keys = []
    for key_length in range(1, KEY_ITEMS):
        key_stats = summarise(
            keys, by="key", holders="count(*)", longer="sum(remaining - least + 1)"
        )
        is_hot_key = f"holders / 2 * holders > {PAIRS_PER_KEY} * longer"
        hot_keys, metrics = materialise_with_metrics(
            key_stats.filter(is_hot_key), keys="count(*)"
        )
        if not metrics.get("keys"):
            break
        flagged = keys.join(hot_keys, "key", "left")
        # Two very small sets may be similar without sharing another item, so they keep the shorter key too.
        final_keys.append(
            flagged.filter(f"holders IS NULL OR least <= {key_length}").select(
                keys.columns
            )
        )
        extended = (
            flagged.filter("holders IS NOT NULL")
            .join(next_items, "name")
            .filter("next > last")
        )
        extended = extended.selectExpr(
            "xxhash64(key, next.item)",
            "name",
            "size",
            "least",
            "next",
            f"{key_length} + from_next",
        )
        keys = materialise(extended.toDF(*keys.columns).filter("remaining >= least"))
    return reduce(DataFrame.union, final_keys, keys).select(
        "key", "name", "size", "remaining"
    )


def find_candidate_pairs(keys: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the distinct pairs of sets that share a blocking key and can still reach the required overlap."""
    smaller = keys.filter(
        _meets_jaccard_threshold("remaining", threshold, "2 * size")
    ).toDF("key", "a", "size_a", "remaining_a")
    return (
        smaller.join(keys.toDF("key", "b", "size_b", "remaining_b"), "key")
        .filter(
            f"(size_a, a) < (size_b, b) AND {_meets_jaccard_threshold('least(remaining_a, remaining_b)', threshold)}"
        )
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def _meets_jaccard_threshold(
    overlap: str, threshold: Fraction, total_size: str = "size_a + size_b"
) -> str:
    return f"{overlap} * {threshold.numerator + threshold.denominator} >= ({total_size}) * {threshold.numerator}"
