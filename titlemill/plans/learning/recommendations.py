"""Recommend related titles using association rules of the form: word in a title -> related title.

The model is a distributed table of rules, so it scales with the vocabulary and is never collected to one machine.
"""

from pyspark.sql import DataFrame

from titlemill.functions.identity import in_hash_sample
from titlemill.functions.text import words
from titlemill.operators.grouping import summarise
from titlemill.operators.skew import join_skewed_aggregate, top_n_per_key
from titlemill.plans.network.graph import get_title_edges, filter_valid_titles
from titlemill.sources.datasets import PAIR
from titlemill.storage.workspace import materialise

# A rule is kept if at least this fraction of the edges from titles containing its word lead to its related title.
MIN_CONFIDENCE = 0.02
HIDDEN_SIXTEENTHS = 2


def mine_association_rules(
    edges: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Mine (``word``, ``related_title``, ``confidence``) rules from distinct title pairs.

    A specific word yields high-confidence rules for a few titles. A generic word such as ``senior``
    co-occurs with so many titles that only the most widely listed ones reach the threshold.
    """
    cooccurrences = _by_word(edges).groupBy("word", "related_title").count()
    totals = summarise(
        _by_word(edges.groupBy("job_title").count()), by="word", total="sum(count)"
    )
    rules = join_skewed_aggregate(cooccurrences, totals, "word").filter(
        f"count >= {min_confidence}D * total"
    )
    # Smooth the denominator so that low-support rules score below well-supported ones.
    return rules.selectExpr(
        "word", "related_title", "count / (total + 4) AS confidence"
    )


def recommend(edges: DataFrame, rules: DataFrame, top_n: int = 10) -> DataFrame:
    """For each title with outgoing edges, return the top titles it does not yet list, by summed rule confidence."""
    matched_rules = join_skewed_aggregate(
        _by_word(edges.select("job_title").distinct()), rules, "word"
    )
    scores = summarise(
        matched_rules.filter("job_title != related_title"),
        by=PAIR,
        score="sum(bigint(confidence * 1e9))",
    )
    candidates = scores.join(edges, list(PAIR), "left_anti")
    return top_n_per_key(candidates, "job_title", "score DESC, related_title", top_n)


def evaluate_recommendations(
    job_titles: DataFrame, related_titles: DataFrame
) -> DataFrame:
    """Return recommendations from a model trained with a deterministic eighth of the edges held out.

    ``is_hidden`` flags recommendations that recover a held-out edge, as a measure of model quality.
    """
    titles = filter_valid_titles(job_titles).select("job_title")
    is_holdout = in_hash_sample(
        "concat(job_title, '|', related_title)", HIDDEN_SIXTEENTHS
    )
    edges = materialise(
        get_title_edges(related_titles)
        .distinct()
        .join(titles, "job_title", "left_semi")
        .join(titles.toDF("related_title"), "related_title", "left_semi")
        .selectExpr("*", f"{is_holdout} AS is_hidden")
    )
    training = edges.filter("NOT is_hidden")
    recommendations = recommend(training, mine_association_rules(training))
    return recommendations.join(
        edges.filter("is_hidden"), list(PAIR), "left"
    ).selectExpr(
        "job_title",
        "place",
        "related_title AS suggested_title",
        "is_hidden IS NOT NULL AS is_hidden",
    )


def _by_word(df: DataFrame) -> DataFrame:
    """Explode ``job_title`` to one row per word, plus one for an empty token shared by all titles."""
    return df.selectExpr(
        "*", f"explode(array_append({words('job_title')}, '')) AS word"
    )
