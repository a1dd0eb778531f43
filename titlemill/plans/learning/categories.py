"""Cluster job titles into occupational categories with k-means on the words in each title and its related titles."""

import logging
from functools import partial

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, IndexToString
from pyspark.sql import DataFrame

from titlemill.functions.text import words
from titlemill.operators.grouping import summarise
from titlemill.operators.skew import top_n_per_key
from titlemill.plans.learning.vocabulary import is_in_vocabulary
from titlemill.plans.network.graph import filter_valid_titles
from titlemill.storage.workspace import materialise, run_concurrently

logger = logging.getLogger(__name__)

# Stop words that describe seniority or working arrangements rather than an occupation.
GRADE_WORDS = (
    "assistant associate chief deputy general head i ii iii interim iv jr junior lead nights principal "
    "regional remote senior sr"
).split()

CATEGORIES = 12
# Number of hash buckets. Every word is hashed to a feature, so there is no vocabulary cutoff.
FEATURES = 2**15
# Spark's k-means requires an iteration limit. A warning is logged if it is reached.
MAX_ITERATIONS = 300
# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_STARTS = 4
OTHER_LABEL = "other"


def fit_category_model(
    job_titles: DataFrame,
    related_titles: DataFrame,
    categories: int = CATEGORIES,
    seed: int = 7,
) -> tuple[PipelineModel | None, DataFrame]:
    """Return the fitted model (``None`` if no title has an informative word) and the categorised titles.

    Only the fixed-size weights, centroids and labels are collected to the driver. Refitting produces
    different categories; to keep them stable, save the model and use ``assign_categories``.
    """
    bags = materialise(
        _build_bags_of_words(filter_valid_titles(job_titles), related_titles)
    )
    if bags.isEmpty():
        return None, job_titles.selectExpr(
            "job_title", "0 AS category", f"'{OTHER_LABEL}' AS label"
        )

    hashing_tf = HashingTF(
        numFeatures=FEATURES, inputCol="words", outputCol="word_counts"
    )
    weights = _weights(hashing_tf.transform(bags))
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="word_counts", outputCol="features"
    )

    def fit_pipeline(run: int) -> PipelineModel:
        k_means = KMeans(
            k=categories,
            seed=seed + run,
            maxIter=MAX_ITERATIONS,
            tol=0.001,
            distanceMeasure="cosine",
        )
        return Pipeline(stages=[hashing_tf, scaler, k_means]).fit(bags)

    candidates = run_concurrently(
        bags.sparkSession, *(partial(fit_pipeline, run) for run in range(NUM_STARTS))
    )
    best_model = min(
        candidates, key=lambda candidate: candidate.stages[-1].summary.trainingCost
    )
    if best_model.stages[-1].summary.numIter >= MAX_ITERATIONS:
        logger.warning(
            "The categories have not settled after %d passes.", MAX_ITERATIONS
        )

    labels = _top_words_per_category(best_model.transform(bags), categories)
    model = PipelineModel(
        [
            *best_model.stages,
            IndexToString(inputCol="prediction", outputCol="label", labels=labels),
        ]
    )
    return model, _label_titles(job_titles, bags, model)


def assign_categories(
    job_titles: DataFrame, related_titles: DataFrame, model: PipelineModel
) -> DataFrame:
    """Return every job title with its 1-based ``category`` and a label made of the category's top words.

    Category 0 (``other``) holds ``no data`` and titles with no informative word in them or their related titles.
    """
    return _label_titles(
        job_titles,
        _build_bags_of_words(filter_valid_titles(job_titles), related_titles),
        model,
    )


def _label_titles(
    job_titles: DataFrame, bags: DataFrame, model: PipelineModel
) -> DataFrame:
    return job_titles.join(model.transform(bags), "job_title", "left").selectExpr(
        "job_title",
        "coalesce(prediction + 1, 0) AS category",
        f"coalesce(label, '{OTHER_LABEL}') AS label",
    )


def _weights(term_frequencies: DataFrame) -> np.ndarray:
    """Compute IDF weights, down-weighting features unique to one title because they link it to no other."""
    idf_model = IDF(inputCol="word_counts").fit(term_frequencies)
    doc_freq = np.array(idf_model.docFreq)
    return np.where(
        doc_freq > 1, np.log1p(idf_model.numDocs / np.maximum(doc_freq, 1)), 0.1
    )


def _top_words_per_category(predictions: DataFrame, categories: int) -> list[str]:
    """Return each category's top three words, favouring those frequent in it and rare elsewhere."""
    tokens = predictions.selectExpr("prediction", "explode(words) AS word")
    word_counts = summarise(tokens, by=["prediction", "word"], mentions="count(*)")
    scored = word_counts.selectExpr(
        "*", "mentions / sum(mentions) OVER (PARTITION BY word) * mentions AS score"
    )
    top_words = sorted(
        top_n_per_key(scored, "prediction", "score DESC, word", 3).collect(),
        key=lambda row: row.place,
    )
    return [
        ", ".join(row.word for row in top_words if row.prediction == i) or OTHER_LABEL
        for i in range(categories)
    ]


def _build_bags_of_words(titles: DataFrame, related_titles: DataFrame) -> DataFrame:
    """Collect each title's informative ``words``, deduplicated separately for the title and its related titles."""
    texts = titles.selectExpr("job_title", "job_title AS text", "true AS own").union(
        related_titles.selectExpr("job_title", "related_title", "false")
    )
    informative_words = f"filter({words('text')}, word -> word RLIKE '[^0-9]' AND NOT {is_in_vocabulary('word', GRADE_WORDS)})"
    return summarise(
        texts.selectExpr(
            "job_title", "own", f"explode_outer({informative_words}) AS word"
        ),
        by="job_title",
        words="concat(collect_set(IF(own, word, NULL)), collect_set(IF(own, NULL, word)))",
        is_title="bool_or(own)",
    ).filter("is_title AND size(words) > 0")
