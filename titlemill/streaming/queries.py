"""Run the streaming jobs on a folder of tables. Each processes all available input and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.operators.grouping import summarise
from titlemill.operators.ids import highest_id
from titlemill.plans.intake.staging import Staging
from titlemill.plans.warehouse.increments import ADDED_PARENTS
from titlemill.plans.warehouse.model import Warehouse
from titlemill.sources.datasets import (
    DROPPED_FILES,
    IMPORT_ATTEMPTS,
    JOB_TITLES,
    RELATED_TITLES,
    STAGED_TITLES,
    read_table,
    stream_lines,
    stream_table,
    table_path,
)
from titlemill.storage.tables import TableSet
from titlemill.streaming import attempts, deliveries, volume, warehouse, watch


def watch_folder_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each file drop exactly once as it arrives, and summarise the staged rows.

    Returns one row per staging table and title. ``watch.watch_folder`` runs the same import on files
    in a landing folder once they stop changing.
    """
    staging = Staging.scratch(spark)
    watch.import_arriving_drops(
        stream_table(spark, data_dir, DROPPED_FILES), staging
    ).awaitTermination()
    return summarise(
        staging.rows(),
        by=["table_name", "title"],
        staged_rows="count(*)",
        count_sum="sum(pdl_count)",
        list_entries="sum(size(top_related_titles))",
    )


def stream_merge_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a single row per title across all deliveries.

    Each row has the first valid count in file order, and the title's numbers of distinct lines and related
    titles.
    """
    tables = TableSet.scratch(spark)
    deliveries.merge_titles(stream_lines(spark, data_dir), tables).awaitTermination()
    return tables.read(deliveries.LIVE_TITLES).drop("counted_at")


def stream_upsert_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert counts from the most recently modified deliveries into the parent table.

    Returns one row per title. ``source_file_id`` identifies the file its count came from, and is null if
    no delivery provided one.
    """
    tables = TableSet.scratch(spark)
    deliveries.bootstrap_live_counts(tables, table_path(data_dir, JOB_TITLES.name))
    deliveries.upsert_counts(stream_lines(spark, data_dir), tables).awaitTermination()
    return tables.read(deliveries.LIVE_COUNTS).drop("modified_at", "line_no")


def stream_drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows across the full delivery history for downstream jobs.

    Returns each distinct cleaned row once, keyed by its content hash ``row_id``.
    """
    tables = TableSet.scratch(spark)
    deliveries.append_distinct_rows(
        stream_lines(spark, data_dir), tables
    ).awaitTermination()
    return tables.read(deliveries.DISTINCT_ROWS).drop("related")


def stream_new_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect titles that are not in the warehouse as soon as they are delivered.

    Returns one row per new title: the file and day it was first seen, and whether it ``has_count``.
    """
    tables = TableSet.scratch(spark)
    job_titles = read_table(spark, data_dir, JOB_TITLES)
    deliveries.track_new_titles(
        stream_lines(spark, data_dir), job_titles, tables
    ).awaitTermination()
    return tables.read(deliveries.NEW_TITLES)


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily metrics for detecting low-volume, faulty or late deliveries.

    Returns one row per UTC day on which files were written, with the numbers of lines, files, lines
    without a count, and late lines.
    """
    tables = TableSet.scratch(spark)
    volume.track_daily_volume(stream_lines(spark, data_dir), tables).awaitTermination()
    return tables.read(volume.DAILY_VOLUME)


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged rows into the warehouse, so that no scheduled load is needed.

    Returns one row per parent after the load, with its ``is_new`` flag, ``children_added`` count and
    total ``children`` count.
    """
    target = Warehouse.copy_of(spark, data_dir)
    previous_max_id = highest_id(target.read(RELATED_TITLES))
    warehouse.load_warehouse(
        stream_table(spark, data_dir, STAGED_TITLES), target
    ).awaitTermination()

    snapshot = target.current()
    new_parents = snapshot.read(ADDED_PARENTS).selectExpr("job_title", "true AS is_new")
    added_count = f"count_if(id > {previous_max_id})"
    child_counts = summarise(
        snapshot.read(RELATED_TITLES),
        by="job_title",
        children_added=added_count,
        children="count(*)",
    )
    parents = (
        snapshot.read(JOB_TITLES)
        .join(new_parents, "job_title", "left")
        .join(child_counts, "job_title", "left")
    )
    return parents.fillna({"is_new": False, "children_added": 0, "children": 0})


def stream_top_related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top-ten list after every batch of child rows, without recounting the table.

    Returns the final list, which matches the view ``top_related_titles``.
    """
    tables = TableSet.scratch(spark)
    job_titles = read_table(spark, data_dir, JOB_TITLES)
    children = stream_table(spark, data_dir, RELATED_TITLES)
    warehouse.track_top_titles(children, job_titles, tables).awaitTermination()
    return tables.read(warehouse.TOP_TITLES)


def stream_unfinished_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of import attempts that need investigation.

    Returns one row per attempt whose ``status`` is ``no_end``, or ``slow`` because it took over ten minutes.
    """
    tables = TableSet.scratch(spark)
    attempts.flag_slow_or_unfinished_attempts(
        stream_table(spark, data_dir, IMPORT_ATTEMPTS), tables
    ).awaitTermination()
    return tables.read(attempts.FLAGGED_ATTEMPTS)
