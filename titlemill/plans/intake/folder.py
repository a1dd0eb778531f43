"""Incrementally import new files from a landing folder and report files that exceed the age limit."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.functions.times import to_micros, micros_between, micros_to_units
from titlemill.operators.ids import highest_id, with_serial_ids
from titlemill.plans.intake.archive import add_to_archive, list_archived_files
from titlemill.plans.intake.housekeeping import AGE_LIMIT
from titlemill.plans.intake.importer import stage_drops, invalidate_older_versions
from titlemill.plans.intake.large_delivery import stage_deliveries
from titlemill.plans.intake.resume import skip_finished_files
from titlemill.plans.intake.staging import IMPORT_LOG, Staging
from titlemill.sources.datasets import FILE_VERSION
from titlemill.sources.drops import IS_CSV_DROP
from titlemill.sources.landing import (
    CHUNK_BYTES,
    split_into_fixed_size_spans,
    list_folder,
    read_spans,
)
from titlemill.sources.large_csv import CHUNK_TEXT_EXPR, split_into_record_aligned_spans
from titlemill.storage.tables import Change
from titlemill.storage.workspace import materialise_with_metrics, temporary_steps

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportOptions:
    """Options for importing files from a landing folder."""

    # Files modified within this interval may still be being written and are deferred to the next run.
    settle: timedelta = timedelta(seconds=2)
    # Whether a new file version replaces the staged rows of earlier versions instead of appending to them.
    replace: bool = False
    # Whether to archive all files, regardless of type, in the staging area.
    archive: bool = False
    # Larger files are split across tasks. This does not affect their rows, log entries or archived copies.
    chunk_bytes: int = CHUNK_BYTES


def import_folder(
    folder: str, staging: Staging, options: ImportOptions = ImportOptions()
) -> DataFrame:
    """Import the file versions that are not in the import log yet, and return their log rows.

    A version is identified by path, modification time and size, so a redelivered file is imported
    again. Only these files are opened, and subfolders are not scanned. Files that are unreadable or
    change during the run are not logged, so the next run retries them. The folder is never modified.
    """
    spark, change = staging.spark, staging.begin()
    is_large = f"{IS_CSV_DROP} AND size_bytes > {options.chunk_bytes}"
    with temporary_steps(spark):
        pending_files, metrics = materialise_with_metrics(
            _find_pending_files(folder, change, options),
            files="count(*)",
            large=f"count_if({is_large})",
        )
        if not metrics.get("files"):
            return IMPORT_LOG.empty(spark)

        max_drop_id = highest_id(change.read(IMPORT_LOG), "drop_id")
        new_files = with_serial_ids(
            pending_files.filter("drop_id IS NULL").orderBy("modified_at", "file_path"),
            max_drop_id,
            "drop_id",
        )
        files_with_ids = new_files.unionByName(
            pending_files.filter("drop_id IS NOT NULL")
        )
        chunks = _materialise_chunks(
            folder, files_with_ids, is_large if metrics["large"] else None, options
        )
        if chunks.isEmpty():
            return IMPORT_LOG.empty(spark)

        pending_chunks = skip_finished_files(
            chunks.filter(f"drop_id > {max_drop_id}"), change
        )
        regular_files = pending_chunks.filter(f"start = 0 AND NOT ({is_large})").drop(
            "fault"
        )
        stage_drops(
            regular_files.selectExpr("*", f"{CHUNK_TEXT_EXPR} AS file_text"), change
        )
        if metrics["large"]:
            large_file_chunks = pending_chunks.filter(is_large).withColumn(
                "part", F.lit("")
            )
            stage_deliveries(
                large_file_chunks.filter("start = 0").select("drop_id", *FILE_VERSION),
                large_file_chunks,
                change,
            )
        if options.archive:
            add_to_archive(chunks.withColumn("file_bytes", F.col("size_bytes")), change)
        new_log_rows = change.read(IMPORT_LOG).filter(f"drop_id > {max_drop_id}")
        if options.replace:
            invalidate_older_versions(new_log_rows, change)
        change.publish()

    staging.show_feeds(new_log_rows)
    return new_log_rows


def find_lingering_files(
    folder: str, staging: Staging, max_age: timedelta = AGE_LIMIT
) -> DataFrame:
    """Recursively list the files older than ``max_age``, for alerting or cleanup.

    ``outcome`` is the file's import outcome, or null if this version has never been processed.
    """
    age_expr = micros_between("modified_at", "current_timestamp()")
    old_files = list_folder(staging.spark, folder, recursive=True).filter(
        f"NOT is_directory AND {age_expr} > {to_micros(max_age)}"
    )
    return old_files.join(staging.log(), list(FILE_VERSION), "left").selectExpr(
        "file_path",
        f"{micros_to_units(age_expr, timedelta(hours=1))} AS age_hours",
        "outcome",
    )


def _find_pending_files(
    folder: str, change: Change, options: ImportOptions
) -> DataFrame:
    """Return the stable files that still need importing or archiving. Logged files include their ``drop_id``."""
    is_stable = ~F.col("is_directory") & (
        F.col("modified_at") <= datetime.now(UTC) - options.settle
    )
    stable_files, metrics = materialise_with_metrics(
        list_folder(change.home.spark, folder).filter(is_stable),
        oldest="unix_micros(min(modified_at))",
    )
    is_recent = f"modified_at >= timestamp_micros({metrics.get('oldest') or 0})"
    import_log = (
        change.read(IMPORT_LOG).filter(is_recent).select("drop_id", *FILE_VERSION)
    )
    files_with_log = stable_files.join(import_log, list(FILE_VERSION), "left")
    if options.archive:
        return files_with_log.join(
            list_archived_files(change).filter(is_recent),
            list(FILE_VERSION),
            "left_anti",
        )
    return files_with_log.filter("drop_id IS NULL")


def _materialise_chunks(
    folder: str, listed: DataFrame, is_large: str | None, options: ImportOptions
) -> DataFrame:
    """Materialise file chunks to keep staged rows, log and archive consistent. Only required files are opened."""
    should_read = "true" if options.archive else IS_CSV_DROP
    spans = split_into_fixed_size_spans(
        listed.filter(f"{should_read} AND NOT ({is_large or 'false'})"),
        options.chunk_bytes,
    )
    if is_large:
        large_file_spans = split_into_record_aligned_spans(
            folder, listed.filter(is_large), options.chunk_bytes
        )
        spans = spans.unionByName(large_file_spans, allowMissingColumns=True)
    chunks, metrics = materialise_with_metrics(
        read_spans(folder, spans), unread="min(IF(content IS NULL, file_path, NULL))"
    )
    if metrics.get("unread"):
        logger.warning(
            "Files such as %s have changed or cannot be read, and are left for later.",
            metrics["unread"],
        )
        chunks = chunks.join(
            chunks.filter("content IS NULL").select("drop_id"), "drop_id", "left_anti"
        )
    unopened_files = listed.filter(f"NOT ({should_read})").withColumn("start", F.lit(0))
    return chunks.unionByName(unopened_files, allowMissingColumns=True)
