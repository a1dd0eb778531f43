"""Analysis jobs that run on a directory of tables. Each run creates its views in an isolated namespace."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.plans.analysis import reports, stored_counts, views
from titlemill.plans.intake.importer import import_drops
from titlemill.plans.intake.staging import Staging
from titlemill.plans.warehouse.loads import append_new_titles, build_warehouse
from titlemill.plans.warehouse.model import Warehouse
from titlemill.sources.datasets import (
    STAGED_TITLES,
    read_drops,
    read_table,
    read_warehouse,
)


def files_to_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: ingest the file drops, build the warehouse and read its three views.

    Returns the views as one table of ``view_name``, ``job_title`` and ``value``.
    """
    staging = Staging.scratch(spark)
    warehouse = Warehouse.scratch(spark).in_own_namespace()
    import_drops(read_drops(spark, data_dir), staging)
    build_warehouse(staging.spread_loads(), warehouse)
    views.create_views(warehouse)
    return views.read_views(warehouse)


def analysis_views_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the views, then append the new staged titles.

    Returns the views as one table, like ``files_to_analysis``. They reflect the new titles without being
    recreated.
    """
    warehouse = Warehouse.copy_of(spark, data_dir).in_own_namespace()
    views.create_views(warehouse)
    append_new_titles(read_table(spark, data_dir, STAGED_TITLES), warehouse)
    return views.read_views(warehouse)


def top_related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of the ten job titles with the most child rows, each with its child row ``count``."""
    return _create_and_read_view(spark, data_dir, views.TOP_RELATED_TITLES)


def title_pdl_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``TITLE_PDL_COUNT`` view, which despite its name has the same rows as ``top_related_titles``."""
    return _create_and_read_view(spark, data_dir, views.TITLE_PDL_COUNT)


def manager_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of the mean profile count, as an integer, of the titles that list ``manager``.

    The view has one row, or none if no title lists ``manager``.
    """
    return _create_and_read_view(spark, data_dir, views.MANAGER_TITLES)


def related_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each job title's outgoing and incoming relations.

    Returns one row per title with counts of its child rows, its distinct related titles, and the titles
    that list it (``listed_by``).
    """
    return reports.count_relations(*read_warehouse(spark, data_dir))


def average_count_by_related_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``manager_titles`` metric for all related titles in one pass.

    Returns one row per related title, with counts of the rows and titles that list it and their mean profile count.
    """
    return reports.mean_count_by_related_title(*read_warehouse(spark, data_dir))


def top_titles_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten job titles by profile count, each with its number of child rows."""
    return reports.rank_titles_by_count(*read_warehouse(spark, data_dir))


def manager_pattern_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen ``manager_titles`` to related titles that merely contain the word, like ``sales manager``.

    One row per job title with such ``matches``; ``lists_exact`` says whether it lists plain ``manager``
    too.
    """
    return reports.find_titles_by_related_word(*read_warehouse(spark, data_dir))


def unknown_related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the related titles that have no match in the parent table.

    Returns one row per unmatched title. ``clean_match`` is the job title it matches after cleaning, if any.
    """
    return reports.find_unknown_related(*read_warehouse(spark, data_dir))


def best_related_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each title's top three related job titles by profile count, for display.

    Returns one row per job title and ``place``.
    """
    return reports.rank_related_per_title(*read_warehouse(spark, data_dir))


def materialise_related_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise each title's child count, append the staged lists and refresh the counts incrementally.

    Returns one row per job title, with ``count_before`` and ``count_after``. The refresh reads only the
    appended rows.
    """
    warehouse = Warehouse.copy_of(spark, data_dir)
    stored_counts.store_counts(warehouse)
    refreshed = stored_counts.append_and_refresh(
        read_table(spark, data_dir, STAGED_TITLES), warehouse
    )
    return refreshed.read(stored_counts.CHILD_COUNTS)


def _create_and_read_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse.copy_of(spark, data_dir).in_own_namespace()
    views.create_views(warehouse, [name])
    return views.read_view(warehouse, name)
