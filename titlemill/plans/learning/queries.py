"""Entry points that run the machine learning jobs on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.operators.tuning import repartition_small_scan
from titlemill.plans.learning import categories, counts, recommendations
from titlemill.sources.datasets import (
    JOB_TITLES,
    STAGED_TITLES,
    read_table,
    read_warehouse,
)


def estimate_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate profile counts for titles that cannot be loaded because their count is missing.

    Returns one row per such title (``missing``) and one per known title held out to evaluate the
    model (``holdout``).
    """
    job_titles = repartition_small_scan(
        read_table(spark, data_dir, JOB_TITLES), "job_title"
    )
    return counts.predict_missing_counts(
        job_titles, read_table(spark, data_dir, STAGED_TITLES)
    )


def predict_related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten related titles for each job title, based on what similar titles list.

    Returns one row per title and rank (``place``). ``is_hidden`` flags recommendations that match
    a real link held out from training.
    """
    return recommendations.evaluate_recommendations(*read_warehouse(spark, data_dir))


def cluster_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the job titles into twelve occupational categories.

    Returns one row per title, with its ``category`` number and a ``label`` made of the category's
    most distinctive words.
    """
    job_titles, related_titles = read_warehouse(spark, data_dir)
    _, assignments = categories.fit_category_model(
        job_titles, repartition_small_scan(related_titles, "id")
    )
    return assignments
