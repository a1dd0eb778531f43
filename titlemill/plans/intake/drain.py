"""Process all pending files in a landing folder and report which ones its owner can safely delete."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame

from titlemill.functions.times import to_micros
from titlemill.operators.grouping import summarise
from titlemill.operators.tuning import repartition_small_scan
from titlemill.plans.intake.archive import (
    IS_ARCHIVABLE,
    add_to_archive,
    list_archived_files,
    as_chunks,
)
from titlemill.plans.intake.folder import ImportOptions, import_folder
from titlemill.plans.intake.importer import stage_drops, filter_unlogged_drops
from titlemill.plans.intake.resume import skip_finished_files
from titlemill.plans.intake.staging import IMPORT_LOG, Staging
from titlemill.sources.datasets import FILE_VERSION
from titlemill.sources.drops import IS_TOP_LEVEL_FILE
from titlemill.sources.landing import list_folder
from titlemill.storage.tables import Change, Table
from titlemill.storage.workspace import materialise_with_metrics, temporary_steps

# The state of every folder entry as of the latest drain.
FOLDER_STATES = Table(
    "folder_states",
    {
        **{name: IMPORT_LOG.columns[name] for name in (*FILE_VERSION, "drop_id")},
        "state": "string",
        "records_imported": "bigint",
        "safe_to_clear": "boolean",
    },
)

_STATE_EXPR = f"""
    CASE
        WHEN NOT ({IS_TOP_LEVEL_FILE}) THEN 'left'
        WHEN outcome IS NULL THEN 'waiting'
        WHEN outcome = 'ignored' THEN 'other_type'
        ELSE outcome
    END AS state
"""


def drain_folder(
    folder: str, staging: Staging, options: ImportOptions = ImportOptions()
) -> DataFrame:
    """Import and archive a folder's new files, then publish and return the state of every entry.

    Subfolders and their files are marked ``left``. Unsettled or unreadable files are marked ``waiting``
    until the next run. All other files have a verified backup and are ``safe_to_clear``; their state is
    ``other_type``, ``done_before`` (processed by an earlier watcher), ``imported``, ``empty`` or ``failed``.
    """
    import_folder(folder, staging, replace(options, archive=True))
    txn = staging.begin()
    drop_ids = txn.read(IMPORT_LOG).select("drop_id", *FILE_VERSION)
    entries = list_folder(staging.spark, folder, recursive=True).join(
        drop_ids, list(FILE_VERSION), "left"
    )
    return _publish_states(entries, txn)


def drain_drops(
    drops: DataFrame, staging: Staging, settle_time: timedelta = ImportOptions.settle
) -> DataFrame:
    """Like ``drain_folder``, but for a DataFrame of drops, using the latest ``landed_at`` as the current time."""
    txn = staging.begin()
    latest_drops = summarise(
        drops, by="file_path", drop_id="max_by(drop_id, struct(landed_at, drop_id))"
    )
    with temporary_steps(staging.spark):
        entries = drops.join(latest_drops, "drop_id", "left_semi")
        entries, metrics = materialise_with_metrics(
            entries, now="unix_micros(max(landed_at))"
        )
        is_settled = f"unix_micros(landed_at) <= {(metrics.get('now') or 0) - to_micros(settle_time)}"
        ready_files = entries.filter(f"{IS_ARCHIVABLE} AND {is_settled}")
        add_to_archive(as_chunks(ready_files), txn)
        stage_drops(
            skip_finished_files(
                filter_unlogged_drops(
                    repartition_small_scan(ready_files, "drop_id"), txn
                ),
                txn,
            ),
            txn,
        )
        return _publish_states(entries, txn)


def files_to_clear(folder: str, staging: Staging) -> DataFrame:
    """Return the folder's files that are unchanged since archiving, as of when the result is evaluated."""
    archived = list_archived_files(staging.current()).select("drop_id", *FILE_VERSION)
    return archived.join(
        list_folder(staging.spark, folder), list(FILE_VERSION), "left_semi"
    )


def _publish_states(entries: DataFrame, txn: Change) -> DataFrame:
    join_keys = ["drop_id", "file_path"]
    import_log = txn.read(IMPORT_LOG).select(*join_keys, "outcome", "records_read")
    archived = list_archived_files(txn).selectExpr(*join_keys, "true AS archived")
    states = (
        entries.join(import_log, join_keys, "left")
        .join(archived, join_keys, "left")
        .selectExpr(
            "*",
            _STATE_EXPR,
            "coalesce(records_read, 0) AS records_imported",
            "archived IS NOT NULL AS safe_to_clear",
        )
    )
    txn.write(replace={FOLDER_STATES: states})
    return txn.publish().read(FOLDER_STATES)
