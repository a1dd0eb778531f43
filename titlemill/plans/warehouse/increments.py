"""Incremental warehouse loads. The result is independent of how loads are split into batches."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.operators.grouping import summarise
from titlemill.plans.intake.staging import Staging
from titlemill.plans.warehouse.layout import append_indexed, read_shard_pairs
from titlemill.plans.warehouse.loads import build_new_child_rows, explode_staged_pairs
from titlemill.plans.warehouse.model import Warehouse
from titlemill.sources.datasets import JOB_TITLES, PAIR, RELATED_TITLES
from titlemill.storage.tables import Change, Table
from titlemill.storage.workspace import (
    observe_metrics,
    run_concurrently,
    temporary_steps,
)

# Maximum number of staged rows plus pending pairs for which title hashes are broadcast.
SMALL_BATCH_ROWS = 2_000_000

# Parent rows inserted by incremental loads, each with the earliest load that supplied a count.
ADDED_PARENTS = Table(
    "added_parents",
    {**JOB_TITLES.columns, "load_id": "bigint"},
    fold=partial(
        summarise,
        by="job_title",
        pdl_count="min_by(pdl_count, load_id)",
        load_id="min(load_id)",
    ),
)
# Pairs whose title has no count yet, and therefore no parent row.
PENDING_PAIRS = Table("waiting_pairs", dict.fromkeys(PAIR, "string"))
# Imported drops already processed by ``load_new_drops``.
PROCESSED_LOADS = Table("taken_loads", {"load_id": "bigint"})


def load_new_drops(staging: Staging, warehouse: Warehouse) -> int:
    """Load the drops imported since the last run and return how many were loaded.

    New drops are identified from the import log, and the staging scan skips files from older drops.
    Source deletes are not propagated: rows from a replaced file remain until the next full build.
    """
    txn = warehouse.begin()
    imported = (
        staging.log().filter("outcome = 'imported'").selectExpr("drop_id AS load_id")
    )
    new_loads = txn.not_in(PROCESSED_LOADS, imported, "load_id")
    drop_count, min_load_id = new_loads.selectExpr("count(*)", "min(load_id)").first()
    if drop_count:
        txn.write(append={PROCESSED_LOADS: new_loads})
        recent_rows = staging.spread_loads().filter(F.col("load_id") >= min_load_id)
        with temporary_steps(warehouse.spark):
            add_batch(
                recent_rows.join(txn.written(PROCESSED_LOADS), "load_id", "left_semi"),
                txn,
            )
        txn.publish()
    return drop_count


def add_batch(batch: DataFrame, change: Change) -> None:
    """Deduplicate a staged batch and write its new titles and pairs to the parent and child tables.

    Rows written by other jobs are never modified. A new title takes the count from its earliest load,
    even if that load arrives late. Its pairs stay pending until they can be committed with a parent row.
    """
    pending_pairs = change.read(PENDING_PAIRS)
    parents, children = _read_rows_for_titles(
        pending_pairs.select("job_title").union(batch.select("title")), change
    )
    upserts, has_updates = _compute_parent_upserts(batch, parents, change)
    pairs = pending_pairs.union(explode_staged_pairs(batch))
    new_children, pending_pairs = build_new_child_rows(
        pairs, parents.union(upserts), children, change.highest_id(RELATED_TITLES)
    )
    if has_updates:
        change.delete(JOB_TITLES, upserts, "job_title")
    run_concurrently(
        change.home.spark,
        lambda: append_indexed(change, new_children),
        lambda: change.write(
            append={JOB_TITLES: upserts}, replace={PENDING_PAIRS: pending_pairs}
        ),
    )


def _read_rows_for_titles(titles: DataFrame, change: Change) -> list[DataFrame]:
    """Read parent rows and child pairs. For small batches, filter to ``titles`` before any shuffle."""
    if titles.count() > SMALL_BATCH_ROWS:
        return [change.read(JOB_TITLES), change.read(RELATED_TITLES)]
    hashes = F.broadcast(titles.selectExpr("xxhash64(job_title) AS title_hash"))
    tables = (change.read(JOB_TITLES), read_shard_pairs(change, titles))
    return [
        table.join(hashes, F.expr("xxhash64(job_title) = title_hash"), "left_semi")
        for table in tables
    ]


def _compute_parent_upserts(
    batch: DataFrame, parents: DataFrame, change: Change
) -> tuple[DataFrame, bool]:
    """Record parent upserts in ``ADDED_PARENTS``; return them and whether any update existing rows."""
    candidates = ADDED_PARENTS.fold(
        batch.filter("pdl_count IS NOT NULL").withColumnRenamed("title", "job_title")
    )
    existing = parents.selectExpr("job_title", "true AS known")
    source_loads = change.read(ADDED_PARENTS).selectExpr(
        "job_title", "load_id AS source_load_id"
    )
    joined = candidates.join(existing, "job_title", "left").join(
        source_loads, "job_title", "left"
    )
    upserts, observation = observe_metrics(
        joined.filter("known IS NULL OR load_id < source_load_id"),
        corrected="count(known)",
    )
    change.write(append={ADDED_PARENTS: upserts})
    return JOB_TITLES.conform(change.written(ADDED_PARENTS)), bool(
        observation.get.get("corrected")
    )
