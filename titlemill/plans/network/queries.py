"""Entry points for running the title graph jobs on a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from titlemill.operators.tuning import repartition_small_scan
from titlemill.plans.network import duplicates, structure
from titlemill.plans.network.graph import TitleGraph
from titlemill.sources.datasets import JOB_TITLES, read_table, read_warehouse
from titlemill.storage.workspace import only_result_kept


def title_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directly or transitively related job titles into families (connected components).

    Returns one row per title with its ``family``, labelled by the alphabetically first member, and
    the family's size and total profile count.
    """
    return _run_graph_job(*read_warehouse(spark, data_dir), structure.families)


def title_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect occupational communities within families, since one family contains most titles.

    Returns one row per title with its ``community``, labelled by the alphabetically first member,
    and the community's size.
    """
    return _run_graph_job(*read_warehouse(spark, data_dir), structure.communities)


def title_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each job title by the importance of the titles that link to it, not just by in-degree.

    Returns one row per title with its PageRank after ten iterations. The scores average 1.
    """
    return _run_graph_job(*read_warehouse(spark, data_dir), structure.centrality)


def hops_to_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance from each job title to ``manager``.

    Returns one row per title with the minimum ``hops`` and the ``next_title`` on the path. Both are
    null if no path exists.
    """
    return _run_graph_job(*read_warehouse(spark, data_dir), structure.hops_to)


def title_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rare job titles into common ones, for reports that need fewer categories.

    Returns one row per title with its ``root_title``, its ``depth`` below that root, and the root's
    total profile count.
    """
    return structure.roll_up_titles(*read_warehouse(spark, data_dir))


def suggest_related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additional related titles from each title's two-hop neighbours.

    Returns up to three rows per job title, ranked by the number of two-hop ``paths``.
    """
    return _run_graph_job(*read_warehouse(spark, data_dir), structure.suggestions)


def mutual_related_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely synonyms: job titles that list each other as related.

    Returns one row per pair with both profile counts.
    """
    return duplicates.find_mutual_pairs(*read_warehouse(spark, data_dir))


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely typos: longer job titles with an edit distance of one.

    Returns one row per pair. ``preferred`` is the spelling with the higher profile count.
    """
    return duplicates.find_likely_typos(
        repartition_small_scan(read_table(spark, data_dir, JOB_TITLES), "job_title")
    )


def similar_titles_by_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates: job titles whose related titles largely overlap.

    Returns one row per pair with at least 60% overlap, with the exact ``similarity``.
    """
    return duplicates.find_similar_lists(*read_warehouse(spark, data_dir))


@only_result_kept
def _run_graph_job(
    job_titles: DataFrame,
    related_titles: DataFrame,
    job: Callable[[TitleGraph], DataFrame],
) -> DataFrame:
    return job(TitleGraph.of(job_titles, related_titles))
