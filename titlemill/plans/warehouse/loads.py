"""Full and append loads into the warehouse, using an atomic write-audit-publish pattern."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.functions.array_text import split_at_commas
from titlemill.functions.text import parse_count
from titlemill.operators.grouping import first_value, summarise
from titlemill.operators.ids import with_serial_ids, with_unique_ids
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.plans.warehouse.model import Warehouse, audit_load
from titlemill.sources.datasets import JOB_TITLES, PAIR, RELATED_TITLES, STAGED_TEXT
from titlemill.storage.tables import Change, Snapshot, Table
from titlemill.storage.workspace import (
    delete_materialised,
    materialise,
    materialise_with_metrics,
    temporary_steps,
)

QUARANTINED_TITLES = Table(
    "quarantined_titles", {"job_title": "string", "reason": "string"}
)
QUARANTINED_TEXT = Table(
    "quarantined_text", {**STAGED_TEXT.columns, "reason": "string"}
)
ORPHAN_PAIRS = Table("pairs_without_parent", dict.fromkeys(PAIR, "string"))
# Lineage: the source staging table of each child row, if the load specified one.
CHILD_SOURCES = Table("child_sources", {"id": "bigint", "loaded_from": "string"})
LOAD_VALIDATION_RESULTS = Table(
    "load_verdicts",
    {
        "load_id": "bigint",
        "staged_rows": "bigint",
        "null_counts": "bigint",
        "existing_titles": "bigint",
        "repeated_titles": "bigint",
        "committed": "boolean",
        "parents_added": "bigint",
        "children_added": "bigint",
    },
)


def explode_staged_pairs(staged: DataFrame) -> DataFrame:
    """Explode arrays into (``job_title``, ``related_title``) pairs, skipping null elements and keeping duplicates."""
    pairs = staged.selectExpr(
        "title AS job_title", "explode(top_related_titles) AS related_title"
    )
    return pairs.filter("related_title IS NOT NULL")


def get_first_counts(staged: DataFrame) -> DataFrame:
    """Return each staged title with its first non-null count in load order, or null if it has none."""
    return summarise(
        staged, by="title AS job_title", pdl_count=first_value("pdl_count", "load_id")
    )


def build_warehouse(staged: DataFrame, warehouse: Warehouse) -> Snapshot:
    """Build both tables from staging: one parent row per title, one child row per distinct pair.

    Titles with no count are quarantined and their related titles skipped. The tables are overwritten,
    so rerunning the job creates no duplicates.
    """
    txn = warehouse.begin()
    titles, metrics = materialise_with_metrics(
        get_first_counts(staged), uncounted="count_if(pdl_count IS NULL)"
    )
    parents, quarantined = _split_by_count(titles)
    pairs = explode_staged_pairs(staged).distinct()
    # Spark eliminates a join with an empty side only after the shuffle, and then won't split skewed partitions.
    if metrics["uncounted"]:
        pairs = pairs.join(quarantined, "job_title", "left_anti")
    txn.write(
        replace={
            JOB_TITLES: parents,
            RELATED_TITLES: with_unique_ids(pairs),
            QUARANTINED_TITLES: quarantined,
        }
    )
    delete_materialised(titles)
    audit_load(txn)
    return txn.publish()


def append_new_rows(
    staged: DataFrame, warehouse: Warehouse, source: str | None = None
) -> Snapshot:
    """Insert titles and pairs not yet in the warehouse, leaving existing rows, counts and ids unchanged.

    New titles with no count are quarantined and their related titles skipped. Child ids continue
    the existing sequence without gaps.
    """
    txn = warehouse.begin()
    with temporary_steps(warehouse.spark):
        new_titles = materialise(
            txn.not_in(JOB_TITLES, get_first_counts(staged), "job_title")
        )
        parents, quarantined = _split_by_count(new_titles)
        all_quarantined = (
            txn.read(QUARANTINED_TITLES)
            .join(new_titles, "job_title", "left_anti")
            .union(quarantined)
        )
        all_parents = txn.read(JOB_TITLES).union(parents)
        max_id = txn.highest_id(RELATED_TITLES)
        children, _ = build_new_child_rows(
            explode_staged_pairs(staged), all_parents, txn.read(RELATED_TITLES), max_id
        )
        appends = {JOB_TITLES: parents, RELATED_TITLES: children}
        if source is not None:
            appends[CHILD_SOURCES] = children.withColumn("loaded_from", F.lit(source))
        txn.write(append=appends, replace={QUARANTINED_TITLES: all_quarantined})
    audit_load(txn)
    return txn.publish()


def append_new_titles(staged: DataFrame, warehouse: Warehouse) -> Snapshot:
    """Load like ``build_warehouse``, but append only new titles and preserve existing rows."""
    txn = warehouse.begin()
    parents, quarantined = _split_by_count(
        txn.not_in(JOB_TITLES, get_first_counts(staged), "job_title")
    )
    txn.write(append={JOB_TITLES: parents}, replace={QUARANTINED_TITLES: quarantined})
    pairs = (
        explode_staged_pairs(staged)
        .distinct()
        .join(txn.written(JOB_TITLES), "job_title", "left_semi")
    )
    with temporary_steps(warehouse.spark):
        txn.write(append={RELATED_TITLES: with_child_ids(pairs, txn)})
    audit_load(txn)
    return txn.publish()


def build_from_text(dump: DataFrame, warehouse: Warehouse) -> Snapshot:
    """Build both tables from a staging text dump, splitting lists on commas as legacy loads did.

    The dump does not record which row is newer, so all rows of a duplicated title are
    quarantined, as are rows without a valid count.
    """
    duplicates = summarise(dump, by="title", copies="count(*)").filter("copies > 1")
    validated = materialise(
        join_skewed_aggregate(dump, duplicates, "title", "left").selectExpr(
            "*",
            f"{parse_count('pdl_count')} AS profiles",
            "CASE WHEN copies > 1 THEN 'repeated title' WHEN profiles IS NULL THEN 'no valid count' END AS reason",
        )
    )
    valid_rows = validated.filter("reason IS NULL").withColumnRenamed(
        "title", "job_title"
    )
    pairs = valid_rows.selectExpr(
        "job_title",
        f"explode({split_at_commas('top_related_titles')}) AS related_title",
    )
    txn = warehouse.begin()
    txn.write(
        replace={
            JOB_TITLES: valid_rows.selectExpr("job_title", "profiles AS pdl_count"),
            RELATED_TITLES: with_unique_ids(pairs),
            QUARANTINED_TEXT: validated.filter("reason IS NOT NULL"),
        }
    )
    delete_materialised(validated)
    audit_load(txn)
    return txn.publish()


def validate_loads(staged: DataFrame, job_titles: DataFrame) -> DataFrame:
    """Count each load's parent table constraint violations and flag whether it can be committed.

    A row is a duplicate unless it is the title's first occurrence in load order. Counting first
    occurrences per load gives the duplicate count without a skewed join on common titles.
    """
    with_sizes = staged.selectExpr(
        "load_id",
        "title",
        "pdl_count",
        "size(array_compact(top_related_titles)) AS listed",
    )
    load_stats = summarise(
        with_sizes.join(
            job_titles.selectExpr("job_title AS title", "true AS known"),
            "title",
            "left",
        ),
        by="load_id",
        staged_rows="count(*)",
        null_counts="count_if(pdl_count IS NULL)",
        existing_titles="count(known)",
        listed="sum(greatest(listed, 0))",
    )
    first_seen_counts = (
        summarise(staged, by="title", load_id="min(load_id)").groupBy("load_id").count()
    )
    return load_stats.join(first_seen_counts, "load_id", "left").selectExpr(
        "load_id",
        "staged_rows",
        "null_counts",
        "existing_titles",
        "staged_rows - coalesce(count, 0) AS repeated_titles",
        "null_counts + existing_titles + repeated_titles = 0 AS committed",
        "IF(committed, staged_rows, 0) AS parents_added",
        "IF(committed, listed, 0) AS children_added",
    )


def append_whole_loads(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append valid loads exactly as staged, reject invalid loads in full, and return the validation results."""
    txn = warehouse.begin()
    txn.write(
        append={LOAD_VALIDATION_RESULTS: validate_loads(staged, txn.read(JOB_TITLES))}
    )
    validation_results = txn.written(LOAD_VALIDATION_RESULTS)
    accepted = staged.join(
        validation_results.filter("committed"), "load_id", "left_semi"
    )
    with temporary_steps(warehouse.spark):
        children = with_child_ids(explode_staged_pairs(accepted), txn)
        txn.write(
            append={
                JOB_TITLES: accepted.withColumnRenamed("title", "job_title"),
                RELATED_TITLES: children,
            }
        )
    audit_load(txn)
    txn.publish()
    return validation_results


def append_new_pairs(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append staged pairs not yet in the child table, with consecutive ids, and return them.

    Pairs whose title has no parent row are excluded and written to ``ORPHAN_PAIRS``.
    """
    txn = warehouse.begin()
    parents = txn.read(JOB_TITLES)
    children = txn.read(RELATED_TITLES)
    with temporary_steps(warehouse.spark):
        new_children, orphan_pairs = build_new_child_rows(
            explode_staged_pairs(staged),
            parents,
            children,
            txn.highest_id(RELATED_TITLES),
        )
        txn.write(
            append={RELATED_TITLES: new_children}, replace={ORPHAN_PAIRS: orphan_pairs}
        )
    txn.publish()
    return txn.written(RELATED_TITLES)


def with_child_ids(pairs: DataFrame, txn: Change) -> DataFrame:
    """Add positive ids that continue the child table's sequence without gaps."""
    return with_serial_ids(pairs, max(txn.highest_id(RELATED_TITLES), 0))


def build_new_child_rows(
    pairs: DataFrame, parents: DataFrame, children: DataFrame, max_id: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate pairs and return (new child rows with ids, orphan pairs)."""
    pairs = pairs.distinct()
    new_pairs = pairs.join(parents, "job_title", "left_semi").join(
        children, list(PAIR), "left_anti"
    )
    return with_serial_ids(new_pairs, max_id), pairs.join(
        parents, "job_title", "left_anti"
    )


def _split_by_count(titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    quarantined = titles.filter("pdl_count IS NULL").selectExpr(
        "job_title", "'no count' AS reason"
    )
    return titles.filter("pdl_count IS NOT NULL"), quarantined
