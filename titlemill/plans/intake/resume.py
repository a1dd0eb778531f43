"""Resume imports from a previous watcher's attempt log."""

from pyspark.sql import DataFrame

from titlemill.operators.grouping import summarise
from titlemill.operators.ids import with_ids_above
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.plans.intake.importer import stage_drops, filter_unlogged_drops
from titlemill.plans.intake.staging import IMPORT_LOG, Staging
from titlemill.sources.datasets import FILE_VERSION, IMPORT_ATTEMPTS
from titlemill.sources.drops import IS_CSV_DROP
from titlemill.storage.tables import Change
from titlemill.storage.workspace import materialise, run_concurrently, temporary_steps


def adopt_attempt_log(staging: Staging, path: str) -> None:
    """Copy a previous watcher's Parquet attempt log into the staging area, unless it already has one."""
    txn = staging.begin()
    if not txn.paths(IMPORT_ATTEMPTS):
        txn.copy_from(IMPORT_ATTEMPTS, path)
        txn.publish()


def skip_finished_files(files: DataFrame, txn: Change) -> DataFrame:
    """Log CSV file versions finished by a previous watcher as ``done_before`` and return the remaining rows."""
    if not txn.paths(IMPORT_ATTEMPTS):
        return files
    finished_attempts = txn.read(IMPORT_ATTEMPTS).filter("attempt_state = 'finished'")
    finished_files = (
        files.filter(IS_CSV_DROP)
        .join(finished_attempts, list(FILE_VERSION), "left_semi")
        .select("drop_id", *FILE_VERSION)
    )
    log_exprs = (
        "'done_before' AS outcome",
        "0 AS records_read",
        "0 AS titles_staged",
        "NULL AS message",
    )
    txn.write(
        append={IMPORT_LOG: finished_files.distinct().selectExpr("*", *log_exprs)}
    )
    return files.join(txn.written(IMPORT_LOG), "drop_id", "left_anti")


def find_pending_drops(drops: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the first CSV drop of each file version with no finished attempt, without reading file contents.

    ``reason`` is ``retry`` if this version was attempted before, ``changed`` if another version of
    the same path was, and ``new`` otherwise.
    """
    csv_drops = drops.filter(IS_CSV_DROP).select(*FILE_VERSION, "drop_id")
    versions = summarise(
        csv_drops.unionByName(attempts, allowMissingColumns=True),
        by=FILE_VERSION,
        drop_id="min(drop_id)",
        earlier_attempts="count(DISTINCT attempt_id)",
        finishes="count_if(attempt_state = 'finished')",
    )
    unfinished = versions.filter("drop_id IS NOT NULL AND finishes = 0")
    attempted_paths = summarise(attempts, by="file_path", path_tried="true")
    return join_skewed_aggregate(
        unfinished, attempted_paths, "file_path", "left"
    ).selectExpr(
        "drop_id",
        *FILE_VERSION,
        "CASE WHEN earlier_attempts > 0 THEN 'retry' WHEN path_tried THEN 'changed' ELSE 'new' END AS reason",
        "earlier_attempts",
    )


def resume_imports(drops: DataFrame, staging: Staging) -> DataFrame:
    """Import the pending drops, mark their file versions as finished, and return a per-drop report."""
    txn = staging.begin()
    attempts = txn.read(IMPORT_ATTEMPTS)
    pending = materialise(find_pending_drops(drops, attempts))
    finished_attempts = pending.selectExpr(
        "*", "'finished' AS attempt_state", "current_timestamp() AS logged_at"
    )
    with temporary_steps(staging.spark):
        run_concurrently(
            staging.spark,
            lambda: stage_drops(
                drops.join(filter_unlogged_drops(pending, txn), "drop_id", "left_semi"),
                txn,
            ),
            lambda: txn.write(
                append={
                    IMPORT_ATTEMPTS: with_ids_above(
                        finished_attempts, attempts, "attempt_id"
                    )
                }
            ),
        )
    log = txn.publish().read(IMPORT_LOG)
    return pending.join(log.select("drop_id", "records_read"), "drop_id").selectExpr(
        "drop_id",
        "file_path",
        "reason",
        "earlier_attempts",
        "records_read AS records_imported",
    )
