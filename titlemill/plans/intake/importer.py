"""Import drops into staging atomically and idempotently, parsing each with its own header."""

import logging

from pyspark.sql import DataFrame

from titlemill.functions.arrays import array_group_by, let
from titlemill.functions.csv_text import csv_fields
from titlemill.functions.headers import ROLE_COLUMNS
from titlemill.operators.grouping import summarise
from titlemill.operators.merge import merge_titles
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.plans.intake.staging import (
    DESTINATION_COLUMNS,
    IMPORT_LOG,
    RECEIPTS,
    STAGED_ROWS,
    INVALIDATED_DROPS,
    Staging,
)
from titlemill.sources.drops import (
    CLEANED_COLUMN_EXPRS,
    IS_CSV_DROP,
    LONG_DROP_BYTES,
    RECORD_COUNT_EXPR,
    RECORD_RELATED_EXPR,
    RECORD_TITLE_EXPR,
    inspect_drops,
)
from titlemill.storage.tables import Change, Snapshot
from titlemill.storage.workspace import observe_metrics

logger = logging.getLogger(__name__)

_RECORDS_READ = "slice(records, 2, records_read)"
_PARSED_LINE = let(
    "fields",
    csv_fields("record"),
    f"struct({RECORD_TITLE_EXPR}, record_no, {RECORD_COUNT_EXPR}, {RECORD_RELATED_EXPR})",
)
_MERGED_TITLES = array_group_by(
    f"transform({_RECORDS_READ}, (record, record_no) -> {_PARSED_LINE})",
    key="title",
    summary="""struct(
        same[0].title AS title,
        get(array_compact(same.pdl_count), 0) AS pdl_count,
        sort_array(array_distinct(flatten(same.related))) AS top_related_titles
    )""",
)
_RECEIPT = (
    "struct(modified_at, size_bytes, outcome, records_read, size(titles), message)"
)


def import_drops(drops: DataFrame, staging: Staging) -> DataFrame:
    """Import drops and return their log rows. Previously processed drops are skipped."""
    change = staging.begin()
    stage_drops(filter_unlogged_drops(drops, change), change)
    change.publish()
    return change.written(IMPORT_LOG)


def reload_drops(drops: DataFrame, staging: Staging) -> None:
    """Import drops, keeping only the latest version of each of their paths in staging."""
    change = staging.begin()
    stage_drops(filter_unlogged_drops(drops.filter(IS_CSV_DROP), change), change)
    invalidate_older_versions(change.written(IMPORT_LOG), change)
    change.publish()


def invalidate_older_versions(new_log_rows: DataFrame, change: Change) -> None:
    """Invalidate all but the latest imported version of each newly imported path.

    Versions are ordered by ``modified_at``, then ``drop_id``, regardless of arrival order. Older
    versions are soft-deleted through ``INVALIDATED_DROPS``, so no staged rows need rewriting.
    """
    is_imported = "outcome = 'imported'"
    active_versions = change.not_in(
        INVALIDATED_DROPS, change.read(IMPORT_LOG).filter(is_imported), "drop_id"
    )
    latest_versions = summarise(
        active_versions,
        by="file_path",
        newest_id="max_by(drop_id, struct(modified_at, drop_id))",
    )
    affected_paths = latest_versions.join(
        new_log_rows.filter(is_imported).select("file_path").distinct(), "file_path"
    )
    change.write(
        append={
            INVALIDATED_DROPS: join_skewed_aggregate(
                active_versions, affected_paths, "file_path"
            ).filter("drop_id != newest_id")
        }
    )


def filter_unlogged_drops(drops: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the drops that are not in the import log yet."""
    return snapshot.not_in(IMPORT_LOG, drops, "drop_id")


def stage_drops(
    drops: DataFrame, change: Change, long_drop_bytes: int = LONG_DROP_BYTES
) -> None:
    """Write staging rows and log entries for new drops. Any over ``long_drop_bytes`` use a separate pass."""
    is_long = f"coalesce(octet_length(file_text), 0) > {long_drop_bytes}"
    observed_drops, observation = observe_metrics(
        drops, long_drops=f"count_if({is_long})"
    )
    change.write(
        append={STAGED_ROWS: staged_rows(observed_drops.filter(f"NOT {is_long}"))}
    )
    log_entries = (
        change.written(STAGED_ROWS)
        .filter(f"feed = '{RECEIPTS}'")
        .select("drop_id", "file_path", "receipt.*")
    )
    if observation.get.get("long_drops"):
        log_entries = log_entries.union(
            _stage_long_drops(drops.filter(is_long), change)
        )
    write_log(log_entries, change)


def write_log(log_entries: DataFrame, change: Change) -> int:
    """Append to the import log, warn about failed and empty files, and return the failure count."""
    observed_entries, observation = observe_metrics(
        log_entries,
        failed="count_if(outcome = 'failed')",
        a_failure="min(concat(file_path, ': ', message))",
        empty="count_if(outcome = 'empty')",
        an_empty_file="min(IF(outcome = 'empty', file_path, NULL))",
    )
    change.write(append={IMPORT_LOG: observed_entries})
    metrics = observation.get
    if metrics["failed"]:
        logger.warning(
            "%(failed)d files failed, such as %(a_failure)s. See the import log.",
            metrics,
        )
    if metrics["empty"]:
        logger.warning(
            "%(empty)d files have no data records, such as %(an_empty_file)s.", metrics
        )
    return metrics["failed"]


def staged_rows(drops: DataFrame) -> DataFrame:
    """Return one staging row per importable drop and cleaned title, plus a ``receipt`` row of log data per drop.

    Each drop is a single input row, so its titles are merged within that row without a shuffle.
    """
    with_titles = inspect_drops(drops).selectExpr(
        "*", f"IF(records_read > 0, {_MERGED_TITLES}, array()) AS titles"
    )
    with_metadata = with_titles.selectExpr(
        "*", f"{_RECEIPT} AS receipt", *DESTINATION_COLUMNS
    )
    return with_metadata.selectExpr(
        "*", "explode(array_append(titles, NULL)) AS staged"
    ).selectExpr(
        "drop_id",
        "file_path",
        "table_name",
        "staged.*",
        "IF(staged IS NULL, receipt, NULL) AS receipt",
        f"IF(staged IS NULL, '{RECEIPTS}', feed) AS feed",
    )


def _stage_long_drops(drops: DataFrame, change: Change) -> DataFrame:
    """Write the staging rows of long drops, and return their log entries.

    The task holding a drop only finds record boundaries. Parsing, cleaning and merging run across all tasks.
    """
    key_columns = ["drop_id", "file_path"]
    inspected_drops = inspect_drops(drops)
    records = inspected_drops.selectExpr(
        *key_columns,
        *ROLE_COLUMNS,
        f"posexplode({_RECORDS_READ}) AS (record_no, record)",
    )
    parsed_records = records.repartition("drop_id", "record_no").selectExpr(
        "*", f"{csv_fields('record')} AS fields"
    )
    merged_titles = merge_titles(
        parsed_records.selectExpr("*", *CLEANED_COLUMN_EXPRS),
        within=key_columns,
        order="record_no",
    )
    change.write(
        append={
            STAGED_ROWS: merged_titles.selectExpr(
                "*", "NULL AS receipt", *DESTINATION_COLUMNS
            )
        }
    )

    title_counts = summarise(
        change.written(STAGED_ROWS), by="drop_id", titles_staged="count(*)"
    )
    return IMPORT_LOG.conform(
        inspected_drops.join(title_counts, "drop_id", "left").fillna(
            {"titles_staged": 0}
        )
    )
