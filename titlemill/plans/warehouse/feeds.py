"""Staging-to-warehouse jobs that load a single feed or roll back drops."""

import logging

from pyspark.sql import DataFrame

from titlemill.operators.constraints import enforce_constraints
from titlemill.plans.intake.staging import IMPORT_LOG, INVALIDATED_DROPS, Staging
from titlemill.plans.warehouse.increments import ADDED_PARENTS, PENDING_PAIRS
from titlemill.plans.warehouse.loads import append_new_rows, explode_staged_pairs
from titlemill.plans.warehouse.model import Warehouse, parent_violations
from titlemill.sources.datasets import JOB_TITLES, PAIR, RELATED_TITLES
from titlemill.storage.tables import Snapshot
from titlemill.storage.workspace import materialise, temporary_steps

logger = logging.getLogger(__name__)


def load_feed(staging: Staging, table_name: str, warehouse: Warehouse) -> bool:
    """Load new rows, reading only the given staging table. Warn and return False if it is missing."""
    staged = staging.spread_loads(table_name)
    if staged.isEmpty():
        logger.warning(
            "There is no staging table %r, so nothing was loaded.", table_name
        )
        return False
    append_new_rows(staged, warehouse, source=table_name)
    return True


def withdraw_drops(
    drops: DataFrame, staging: Staging, warehouse: Warehouse
) -> Snapshot:
    """Invalidate the given ``drop_id`` values in staging and delete warehouse rows sourced only from them.

    A title whose count came from these drops takes the earliest count in the remaining drops, or is
    deleted with its child rows if there is none. A pair from these drops is deleted unless a remaining
    drop contains it. All other rows and their ids are preserved. Staging is committed first; if the job
    fails between the two commits, retrying the same call completes the rollback.
    """
    staging_txn = staging.begin()
    logged_drops = staging_txn.read(IMPORT_LOG).join(drops, "drop_id", "left_semi")
    staging_txn.write(
        append={
            INVALIDATED_DROPS: staging_txn.not_in(
                INVALIDATED_DROPS, logged_drops, "drop_id"
            )
        }
    )
    staging_txn.publish()

    txn = warehouse.begin()
    remaining = staging.spread_loads()
    with temporary_steps(warehouse.spark):
        invalidated = materialise(
            staging.void_loads().join(
                drops.selectExpr("drop_id AS load_id"), "load_id", "semi"
            )
        )
        invalidated_titles = invalidated.withColumnRenamed("title", "job_title")
        affected_parents = txn.read(JOB_TITLES).join(
            invalidated_titles.select(*JOB_TITLES.columns).distinct(),
            [*JOB_TITLES.columns],
        )
        counts = ADDED_PARENTS.fold(
            remaining.filter("pdl_count IS NOT NULL").withColumnRenamed(
                "title", "job_title"
            )
        )
        recomputed = materialise(
            affected_parents.select("job_title").join(counts, "job_title", "left")
        )
        retained_parents = recomputed.filter("pdl_count IS NOT NULL")
        deleted_parents = recomputed.filter("pdl_count IS NULL")

        stale_pairs = (
            explode_staged_pairs(invalidated)
            .distinct()
            .join(explode_staged_pairs(remaining).distinct(), [*PAIR], "left_anti")
        )
        orphan_pairs = (
            txn.read(RELATED_TITLES)
            .join(deleted_parents, "job_title", "left_semi")
            .select(*PAIR)
        )
        stale_pairs = materialise(stale_pairs)
        txn.delete(RELATED_TITLES, materialise(stale_pairs.union(orphan_pairs)), *PAIR)
        txn.delete(JOB_TITLES, recomputed, "job_title")
        txn.write(append={JOB_TITLES: retained_parents})
        if txn.paths(PENDING_PAIRS):
            # Update incremental state so later batches behave as if these drops were never loaded.
            txn.delete(ADDED_PARENTS, recomputed, "job_title")
            pending_pairs = (
                txn.read(PENDING_PAIRS)
                .union(orphan_pairs)
                .join(stale_pairs, [*PAIR], "left_anti")
            )
            txn.write(
                append={ADDED_PARENTS: retained_parents},
                replace={PENDING_PAIRS: pending_pairs},
            )
    enforce_constraints(parent_violations(txn.read(JOB_TITLES)))
    return txn.publish()
