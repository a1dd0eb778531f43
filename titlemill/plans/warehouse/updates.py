"""Idempotent updates of existing warehouse rows from staged loads."""

from pyspark.sql import DataFrame

from titlemill.functions.identity import format_uuid, row_hash
from titlemill.operators.grouping import last_value, summarise
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.plans.warehouse.loads import explode_staged_pairs, with_child_ids
from titlemill.plans.warehouse.model import Warehouse
from titlemill.sources.datasets import JOB_TITLES, PAIR, RELATED_TITLES
from titlemill.storage.tables import Table
from titlemill.storage.workspace import temporary_steps

# Titles keyed by row hash. ``original`` marks the rows that the table was seeded with.
HASHED_TITLES = Table(
    "hashed_titles",
    {
        "row_id": "string",
        **JOB_TITLES.columns,
        "original": "boolean",
        "last_load_id": "bigint",
    },
)
LIST_CHANGES = Table(
    "list_changes",
    {**dict.fromkeys(PAIR, "string"), "change": "string", "kept_id": "bigint"},
)

_COUNT_ACTION_EXPR = """
    CASE
        WHEN old_count IS NULL THEN 'inserted'
        WHEN old_count != pdl_count THEN 'updated'
        ELSE 'unchanged'
    END AS action
"""
_HASH_ACTION_EXPR = """
    CASE WHEN NOT original THEN 'inserted' WHEN last_load_id IS NULL THEN 'kept' ELSE 'matched' END AS action
"""
_LIST_CHANGE_EXPR = "CASE WHEN id IS NULL THEN 'added' WHEN wanted THEN 'kept' ELSE 'removed' END AS change"


def upsert_counts(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert each title's latest staged count into the parent table. No rows are deleted.

    Returns the updated table, with each title's ``old_count`` and the ``action`` taken.
    """
    transaction = warehouse.begin()
    target_df = transaction.read(JOB_TITLES).toDF("job_title", "old_count")
    source_df = summarise(
        staged.filter("pdl_count IS NOT NULL"),
        by="title AS job_title",
        new_count=last_value("pdl_count", "load_id"),
    )
    merged_df = target_df.join(source_df, "job_title", "full")
    transaction.write(
        replace={
            JOB_TITLES: merged_df.selectExpr(
                "job_title", "coalesce(new_count, old_count) AS pdl_count"
            )
        }
    )
    return (
        transaction.publish()
        .read(JOB_TITLES)
        .join(target_df, "job_title", "left")
        .selectExpr("*", _COUNT_ACTION_EXPR)
    )


def upsert_by_hash(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert staged rows into a table keyed by the hash of title and count, and return that table.

    The table is seeded from the parent table. Seed rows are ``matched`` if a load contains them, else ``kept``;
    other rows are ``inserted``. A changed count creates a new row, so a title may have several.
    """
    transaction = warehouse.begin()
    if transaction.paths(HASHED_TITLES):
        target_df = transaction.read(HASHED_TITLES)
    else:
        target_df = _with_row_id(
            transaction.read(JOB_TITLES).selectExpr(
                "*", "true AS original", "NULL AS last_load_id"
            )
        )
    source_df = staged.filter("pdl_count IS NOT NULL").selectExpr(
        "title AS job_title",
        "pdl_count",
        "false AS original",
        "load_id AS last_load_id",
    )
    merged_df = summarise(
        target_df.union(_with_row_id(source_df)),
        by=["row_id", *JOB_TITLES.columns],
        original="bool_or(original)",
        last_load_id="max(last_load_id)",
    )
    transaction.write(replace={HASHED_TITLES: merged_df})
    published_df = transaction.publish().read(HASHED_TITLES)
    return published_df.selectExpr(
        "row_id", *JOB_TITLES.columns, _HASH_ACTION_EXPR, "last_load_id"
    )


def replace_lists(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace each existing title's related titles with its latest staged list, and return the changes.

    Retained pairs keep their lowest id, and added pairs get new ids. A null list is ignored,
    whereas an empty list deletes all of the title's pairs.
    """
    transaction = warehouse.begin()
    children = transaction.read(RELATED_TITLES)
    staged_lists = staged.filter("top_related_titles IS NOT NULL")
    latest_lists = summarise(
        staged_lists,
        by="title",
        top_related_titles="max_by(top_related_titles, load_id)",
    )
    all_pairs = children.unionByName(
        explode_staged_pairs(latest_lists), allowMissingColumns=True
    )
    distinct_pairs = summarise(
        all_pairs, by=PAIR, id="min(id)", wanted="bool_or(id IS NULL)"
    )
    affected_titles = (
        staged_lists.selectExpr("title AS job_title")
        .distinct()
        .join(transaction.read(JOB_TITLES), "job_title")
    )
    affected_pairs = join_skewed_aggregate(distinct_pairs, affected_titles, "job_title")
    transaction.write(
        replace={
            LIST_CHANGES: affected_pairs.selectExpr(
                "*", _LIST_CHANGE_EXPR, "IF(wanted, id, NULL) AS kept_id"
            )
        }
    )

    changes = transaction.written(LIST_CHANGES)
    unaffected_pairs = children.join(
        changes.filter("change != 'added'"), list(PAIR), "left_anti"
    )
    retained_pairs = changes.filter("change = 'kept'").selectExpr(
        *PAIR, "kept_id AS id"
    )
    with temporary_steps(warehouse.spark):
        added_pairs = with_child_ids(
            changes.filter("change = 'added'").select(*PAIR), transaction
        )
        transaction.write(
            replace={
                RELATED_TITLES: unaffected_pairs.unionByName(
                    retained_pairs
                ).unionByName(added_pairs)
            }
        )
    transaction.publish()
    return changes


def _with_row_id(df: DataFrame) -> DataFrame:
    hashed_df = df.selectExpr(
        "*", f"{row_hash('array(job_title, string(pdl_count))')} AS digest"
    )
    return HASHED_TITLES.conform(
        hashed_df.selectExpr("*", f"{format_uuid('digest')} AS row_id")
    )
