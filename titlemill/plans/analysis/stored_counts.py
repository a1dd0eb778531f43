"""Materialise the counts behind the top-ten view as a table, for use when the view becomes too slow."""

from pyspark.sql import DataFrame

from titlemill.plans.warehouse.loads import explode_staged_pairs, with_child_ids
from titlemill.plans.warehouse.model import Warehouse
from titlemill.sources.datasets import JOB_TITLES, RELATED_TITLES
from titlemill.storage.tables import Snapshot, Table
from titlemill.storage.workspace import temporary_steps

# Child row count per title, before and after the latest refresh.
CHILD_COUNTS = Table(
    "child_counts",
    {"job_title": "string", "count_before": "bigint", "count_after": "bigint"},
)
COUNTED_LOADS = Table("counted_loads", {"load_id": "bigint"})


def store_counts(warehouse: Warehouse) -> Snapshot:
    """Fully recompute every title's child row count. Rerun after any other job modifies the child rows."""
    txn = warehouse.begin()
    zero_counts = txn.read(JOB_TITLES).selectExpr("job_title", "0L AS count_after")
    txn.write(
        replace={CHILD_COUNTS: _increment_counts(zero_counts, txn.read(RELATED_TITLES))}
    )
    return txn.publish()


def append_and_refresh(staged: DataFrame, warehouse: Warehouse) -> Snapshot:
    """Append the staged lists of existing titles as child rows and update the counts incrementally.

    Processed load IDs are published in the same transaction as the counts, so no load is counted twice.
    """
    txn = warehouse.begin()
    if not txn.paths(CHILD_COUNTS):
        raise ValueError("There are no counts to refresh yet. Run store_counts first.")
    new_rows = staged.join(txn.read(COUNTED_LOADS), "load_id", "left_anti")
    matched = new_rows.join(
        txn.read(JOB_TITLES).selectExpr("job_title AS title"), "title", "left_semi"
    )
    with temporary_steps(warehouse.spark):
        children = with_child_ids(explode_staged_pairs(matched), txn)
        txn.write(
            append={
                RELATED_TITLES: children,
                COUNTED_LOADS: new_rows.select("load_id").distinct(),
            }
        )
    txn.write(
        replace={
            CHILD_COUNTS: _increment_counts(
                txn.read(CHILD_COUNTS), txn.written(RELATED_TITLES)
            )
        }
    )
    return txn.publish()


def _increment_counts(counts: DataFrame, children: DataFrame) -> DataFrame:
    return counts.join(
        children.groupBy("job_title").count(), "job_title", "left"
    ).selectExpr(
        "job_title",
        "count_after AS count_before",
        "count_after + coalesce(count, 0) AS count_after",
    )
