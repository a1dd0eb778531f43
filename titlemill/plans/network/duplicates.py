"""Detect job titles that are likely duplicates or synonyms."""

from fractions import Fraction

from pyspark.sql import DataFrame

from titlemill.operators.grouping import summarise
from titlemill.operators.similarity import find_one_edit_pairs, find_similar_sets
from titlemill.plans.network.graph import get_title_edges, filter_valid_titles
from titlemill.sources.datasets import PAIR
from titlemill.storage.workspace import materialise


def find_mutual_pairs(job_titles: DataFrame, related_titles: DataFrame) -> DataFrame:
    """Find pairs of titles that list each other, checking both directions in a single aggregation."""
    pairs = summarise(
        get_title_edges(related_titles),
        by=[
            "least(job_title, related_title) AS title_a",
            "greatest(job_title, related_title) AS title_b",
        ],
        mutual="bool_or(job_title < related_title) AND bool_or(job_title > related_title)",
    )
    return _with_counts(pairs.filter("mutual"), filter_valid_titles(job_titles))


def find_likely_typos(job_titles: DataFrame, min_length: int = 8) -> DataFrame:
    """Find pairs of titles at edit distance 1, preferring the one with the higher profile count.

    Short titles are excluded, since a single edit often turns them into a different word.
    """
    titles = job_titles.filter(f"length(job_title) >= {min_length}")
    pairs = find_one_edit_pairs(titles.select("job_title")).toDF("title_a", "title_b")
    return _with_counts(pairs, titles).selectExpr(
        "title_a", "title_b", "IF(count_a >= count_b, title_a, title_b) AS preferred"
    )


def find_similar_lists(
    job_titles: DataFrame,
    related_titles: DataFrame,
    threshold: Fraction = Fraction(3, 5),
    min_size: int = 5,
) -> DataFrame:
    """Find all pairs of titles whose sets of related titles meet the similarity threshold."""
    members = materialise(
        related_titles.select(*PAIR)
        .distinct()
        .join(job_titles, "job_title", "left_semi")
    )
    return find_similar_sets(members, threshold, min_size).toDF(
        "title_a", "title_b", "shared", "similarity"
    )


def _with_counts(pairs: DataFrame, job_titles: DataFrame) -> DataFrame:
    counts = job_titles.select("job_title", "pdl_count")
    return (
        pairs.join(counts.toDF("title_a", "count_a"), "title_a")
        .join(counts.toDF("title_b", "count_b"), "title_b")
        .select("title_a", "title_b", "count_a", "count_b")
    )
