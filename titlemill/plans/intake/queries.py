"""Intake jobs that run on a directory of input tables. Each run writes to a new folder in the shared workspace."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.functions.text import tidy_title
from titlemill.plans.intake import (
    archive,
    drain,
    health,
    housekeeping,
    importer,
    profiles,
    raw,
    resume,
    typed,
)
from titlemill.plans.intake.staging import Staging
from titlemill.sources.datasets import (
    DROPPED_FILES,
    IMPORT_ATTEMPTS,
    read_drops,
    read_table,
    table_path,
)
from titlemill.sources.drops import inspect_drops
from titlemill.storage.tables import TableSet

# Extra columns that some suppliers send alongside the title and that the import ignores.
SIDE_COLUMNS = {
    "title": "string",
    "median_pay": "double",
    "is_remote": "boolean",
    "first_seen": "date",
}


def import_files_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every dropped CSV file into its staging table, and return the staged rows.

    One row per drop and cleaned title, with the first valid count and the sorted, distinct related
    titles. ``folder.import_folder`` runs the same import on the files in a landing folder.
    """
    staging = Staging.scratch(spark)
    importer.import_drops(read_drops(spark, data_dir), staging)
    return staging.rows().drop("file_path")


def import_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the drops and return the import log, so operators can check each drop's outcome.

    ``outcome`` is ``imported``, ``empty``, ``failed`` (with a ``message``) or ``ignored``. Only
    imported drops have ``records_read`` and ``titles_staged`` above 0.
    """
    import_log = importer.import_drops(
        read_drops(spark, data_dir), Staging.scratch(spark)
    )
    return import_log.drop("modified_at", "size_bytes")


def import_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from a stopped file watcher, importing only the pending files.

    One row per file version that had no finished attempt, with the ``reason`` it was pending, its
    ``earlier_attempts`` and the number of records imported by this run.
    """
    staging = Staging.scratch(spark)
    resume.adopt_attempt_log(staging, table_path(data_dir, IMPORT_ATTEMPTS.name))
    return resume.resume_imports(read_table(spark, data_dir, DROPPED_FILES), staging)


def reload_latest_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the drops, replacing earlier versions of any corrected or completed file.

    Returns the resulting staged rows: one per path and title, from the path's latest valid drop.
    """
    staging = Staging.scratch(spark)
    importer.reload_drops(read_drops(spark, data_dir), staging)
    related_count_expr = "bigint(size(top_related_titles)) AS related_count"
    return staging.rows().selectExpr(
        "file_path", "title", "drop_id", "pdl_count", related_count_expr
    )


def land_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed files of any schema into the raw table as is, for later processing.

    One row per record with its ``fields``. Record 0 is the header, and missing cells are null.
    """
    tables = TableSet.scratch(spark)
    raw.land_records(read_drops(spark, data_dir), tables)
    return tables.read(raw.RAW_RECORDS).drop("file_path")


def stage_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into the raw table, then build the staging rows from it.

    The rows match those of ``import_files_to_staging``, but can be rebuilt without the source files.
    """
    tables = TableSet.scratch(spark)
    raw.land_records(read_drops(spark, data_dir), tables)
    merged_titles = raw.merge_raw_records(tables.read(raw.RAW_RECORDS))
    return merged_titles.select(
        "drop_id", "table_name", "title", "pdl_count", "top_related_titles"
    )


def republish_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the drops, then rebuild staging from the raw table using a title cleaning rule with an extra trim.

    One row per drop and title staged before or after the rebuild, with its new values and whether it
    was ``added``, ``removed``, ``changed`` or ``kept``.
    """
    drops = read_drops(spark, data_dir)
    staging = Staging.scratch(spark)
    raw.land_records(drops, staging)
    importer.import_drops(drops, staging)
    values_expr = "struct(pdl_count, top_related_titles)"
    old_rows = staging.rows().selectExpr("drop_id", "title", f"{values_expr} AS old")
    raw.republish(staging, tidy_title)
    new_rows = staging.rows().selectExpr("drop_id", "title", f"{values_expr} AS new")
    change_type_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' WHEN old = new THEN 'kept' END"
    joined_rows = old_rows.join(new_rows, ["drop_id", "title"], "full")
    return joined_rows.selectExpr(
        "drop_id",
        "title",
        "new.*",
        f"coalesce({change_type_expr}, 'changed') AS change",
    )


def import_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import files of any schema into typed tables. Each table's first file defines its schema.

    One row per file with data: it was either ``appended``, or rejected for an ``unknown_column`` or a
    ``wrong_type`` in ``bad_column``. ``rows_stored`` is counted from the target tables.
    """
    tables = TableSet.scratch(spark)
    typed.import_typed(read_drops(spark, data_dir), tables)
    return typed.read_typed_log(tables.current())


def drain_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog left by a stopped file watcher, and report which files are safe to delete.

    One row per path with its ``state``, the imported record count, whether it is ``safe_to_clear``, and the
    MD5 of the content read back from the archive. ``drain.drain_folder`` does the same for a real folder.
    """
    staging = Staging.scratch(spark)
    resume.adopt_attempt_log(staging, table_path(data_dir, IMPORT_ATTEMPTS.name))
    file_states = drain.drain_drops(read_table(spark, data_dir, DROPPED_FILES), staging)
    with_checksums = file_states.join(
        archive.build_archive_manifest(staging).select("drop_id", "text_md5"),
        "drop_id",
        "left",
    )
    return with_checksums.select(
        "file_path", "drop_id", "state", "records_imported", "safe_to_clear", "text_md5"
    )


def typed_side_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pay, remote and date columns, which the import ignores, from the raw table.

    One row per data record, with typed values. Values that fail type conversion are kept in ``misfits``.
    """
    tables = TableSet.scratch(spark)
    raw.land_records(read_drops(spark, data_dir), tables)
    return raw.parse_typed_records(tables.read(raw.RAW_RECORDS), SIDE_COLUMNS).drop(
        "file_path"
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the valid records from malformed files, and return the quarantined records.

    ``reason`` is ``open_quote`` or ``too_many_fields``; ``good_records`` is the number of records
    recovered from the file.
    """
    tables = TableSet.scratch(spark)
    raw.salvage_records(read_drops(spark, data_dir), tables)
    return tables.read(raw.BAD_RECORDS).drop("file_path", "record")


def normalise_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the import normalises each header, to explain how a supplier's columns are mapped.

    One row per header field, with its standardised ``column_name`` and ``is_list`` flag.
    """
    return profiles.header_names(read_drops(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a storage type for each column of each file, as a starting point for a table definition.

    ``column_type`` is ``INT``, ``FLOAT``, ``BOOLEAN`` or ``TEXT``, inferred from all values rather than a
    sample.
    """
    return profiles.column_types(read_drops(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema changes in supplier feeds.

    One row per non-list column that is ``added`` or ``missing`` in a drop, compared with the feed's first
    drop.
    """
    return profiles.detect_schema_drift(read_drops(spark, data_dir))


def cut_off_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find truncated drops, which were picked up mid-copy and so staged incomplete data.

    One row per truncated drop, with the drop that completed it and the ``missing_bytes``.
    """
    return housekeeping.find_truncated_drops(read_table(spark, data_dir, DROPPED_FILES))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose content exactly duplicates an earlier drop.

    One row per duplicate, with the first drop of that content and whether it had the same path.
    """
    return housekeeping.find_duplicate_drops(read_table(spark, data_dir, DROPPED_FILES))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed metrics to identify suppliers that stop delivering or send invalid files.

    One row per feed and UTC day with CSV files: the ``imported``, ``empty`` and ``failed`` counts, the records
    read, the preceding gap (``silent_days``) and, on the feed's last day, the days inactive (``silent_since``).
    """
    return health.compute_daily_feed_metrics(inspect_drops(read_drops(spark, data_dir)))


def unrecovered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that must be resent because they failed and no newer version resolved the failure.

    One row per path, with the error message of its latest drop, its ``failures``, and whether it was
    ``ever_imported``.
    """
    return health.find_unresolved_failures(inspect_drops(read_drops(spark, data_dir)))


def stale_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a report of unprocessed files that are more than a day old, for alerting.

    One row per path, with its ``age_hours`` and whether an import was ever ``attempted``.
    """
    drops = read_table(spark, data_dir, DROPPED_FILES)
    attempts = read_table(spark, data_dir, IMPORT_ATTEMPTS)
    return housekeeping.report_stale_files(drops, attempts, TableSet.scratch(spark))
