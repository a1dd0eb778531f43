"""Warehouse jobs over a data directory. They write to a scratch copy and never modify the input tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.operators.constraints import find_orphans
from titlemill.operators.grouping import summarise
from titlemill.operators.skew import left_join_skewed
from titlemill.plans.intake.housekeeping import find_truncated_drops
from titlemill.plans.intake.importer import import_drops
from titlemill.plans.intake.staging import Staging
from titlemill.plans.warehouse import (
    checks,
    feeds,
    history,
    layout,
    loads,
    lookups,
    repairs,
    updates,
)
from titlemill.plans.warehouse.model import Warehouse
from titlemill.plans.warehouse.startup import initialise_tables
from titlemill.sources.datasets import (
    BASE_TITLES,
    DROPPED_FILES,
    JOB_TITLES,
    PAIR,
    RELATED_TITLES,
    STAGED_TEXT,
    STAGED_TITLES,
    TITLE_LOOKUP,
    read_drops,
    read_table,
    read_warehouse,
)
from titlemill.storage.tables import TableSet
from titlemill.storage.workspace import materialise, run_concurrently

# Staging tables to load sequentially, most trusted source first.
FEEDS = ("Vendor_Titles", "title_feed")


def startup_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the warehouse in three scenarios: ``new``, ``existing`` and ``dev_reset``.

    Returns the resulting parent table for each ``scenario``. Only an empty table is seeded with the
    default titles.
    """
    base_titles = read_table(spark, data_dir, BASE_TITLES)

    def run_scenario(scenario: str, exists: bool, reset: bool) -> DataFrame:
        warehouse = (
            Warehouse.copy_of(spark, data_dir, JOB_TITLES)
            if exists
            else Warehouse.scratch(spark)
        )
        initialise_tables(
            Staging.scratch(spark).in_own_namespace(),
            warehouse.in_own_namespace(),
            base_titles,
            reset,
        )
        return warehouse.read(JOB_TITLES).select(F.lit(scenario).alias("scenario"), "*")

    scenario_dfs = run_concurrently(
        spark,
        partial(run_scenario, "new", exists=False, reset=False),
        partial(run_scenario, "existing", exists=True, reset=False),
        partial(run_scenario, "dev_reset", exists=True, reset=True),
    )
    return reduce(DataFrame.union, scenario_dfs)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty warehouse from staging and return the parent and child tables joined.

    One row per child with its parent's count. A parent without children has one row with a null ``id``.
    """
    warehouse = Warehouse.scratch(spark).in_own_namespace()
    snapshot = loads.build_warehouse(
        read_table(spark, data_dir, STAGED_TITLES), warehouse
    )
    joined_df = left_join_skewed(
        snapshot.read(JOB_TITLES), snapshot.read(RELATED_TITLES), "job_title"
    )
    return joined_df.select("job_title", "pdl_count", "related_title", "id")


def warehouse_build_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty warehouse from a text dump, reproducing the output of the legacy load.

    One row per title and list fragment, with the number of identical child rows as ``copies``.
    """
    snapshot = loads.build_from_text(
        read_table(spark, data_dir, STAGED_TEXT), Warehouse.scratch(spark)
    )
    pair_counts = snapshot.read(RELATED_TITLES).groupBy(*PAIR).count()
    joined_df = left_join_skewed(snapshot.read(JOB_TITLES), pair_counts, "job_title")
    return joined_df.selectExpr(
        "job_title", "pdl_count", "related_title", "coalesce(count, 0) AS copies"
    )


def warehouse_load_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each staged load atomically, rejecting the whole load if any row is invalid.

    One row per load, with its violations by type, whether it was ``committed``, and the rows added.
    """
    staged = read_table(spark, data_dir, STAGED_TITLES)
    return loads.append_whole_loads(staged, Warehouse.copy_of(spark, data_dir))


def append_related_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged pairs that belong to existing titles and are missing from the child table.

    Returns the new rows. Their ids continue from the previous maximum without gaps.
    """
    staged = read_table(spark, data_dir, STAGED_TITLES)
    return loads.append_new_pairs(staged, Warehouse.copy_of(spark, data_dir))


def upsert_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged counts into the parent table.

    Returns the updated table, with each title's ``old_count`` and whether it was ``inserted``,
    ``updated`` or ``unchanged``.
    """
    staged = read_table(spark, data_dir, STAGED_TITLES)
    return updates.upsert_counts(staged, Warehouse.copy_of(spark, data_dir, JOB_TITLES))


def hash_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rows keyed by a content hash, so that reloading a row cannot create a duplicate.

    One row per ``row_id``, marked ``kept``, ``matched`` or ``inserted``, with the latest load that
    contained it.
    """
    staged = read_table(spark, data_dir, STAGED_TITLES)
    return updates.upsert_by_hash(
        staged, Warehouse.copy_of(spark, data_dir, JOB_TITLES)
    )


def replace_related_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each title's child rows with its latest staged list, deleting pairs no longer listed.

    One row per pair of an affected title, marked ``added``, ``removed`` or ``kept`` (with its
    ``kept_id``).
    """
    staged = read_table(spark, data_dir, STAGED_TITLES)
    return updates.replace_lists(staged, Warehouse.copy_of(spark, data_dir))


def count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history of each title's count, which the parent table does not retain.

    One row per title and range of loads with the same count. The current row has a null ``to_load_id``.
    """
    return history.write_count_history(
        read_table(spark, data_dir, STAGED_TITLES), TableSet.scratch(spark)
    )


def duplicate_title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles that would become duplicate keys if staging were appended to the warehouse as is.

    One row per such title, with its loads, whether it is ``in_warehouse``, and how many counts conflict.
    """
    staged = read_table(spark, data_dir, STAGED_TITLES)
    return checks.find_key_conflicts(staged, read_table(spark, data_dir, JOB_TITLES))


def orphan_related_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the child rows whose job title has no parent row, which violates referential integrity."""
    job_titles, related_titles = read_warehouse(spark, data_dir)
    return find_orphans(related_titles, job_titles, "job_title")


def warehouse_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the whole warehouse, including rows that were never validated during a load.

    One row per key or required-value ``rule``, with the number of rows that violate it.
    """
    return checks.count_rule_violations(*read_warehouse(spark, data_dir))


def load_named_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run insert-only loads of the ``FEEDS`` staging tables, in order, into a seeded warehouse.

    One row per child, with its parent, its ``id`` and its source table as ``loaded_from``. A parent
    without children also has one row.
    """
    staging = Staging.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    initialise_tables(staging, warehouse, read_table(spark, data_dir, BASE_TITLES))
    import_drops(read_drops(spark, data_dir), staging)
    for feed_name in FEEDS:
        feeds.load_feed(staging, feed_name, warehouse)
    children = warehouse.read(RELATED_TITLES).join(
        warehouse.read(loads.CHILD_SOURCES), "id"
    )
    joined_df = left_join_skewed(warehouse.read(JOB_TITLES), children, "job_title")
    return joined_df.select(*JOB_TITLES.columns, "related_title", "loaded_from", "id")


def withdraw_partial_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files, then roll back those that were imported while only partially copied.

    One row per original parent, with its count before and after the rollback (null if deleted) and
    the number of children kept and removed.
    """
    staging = Staging.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    import_drops(read_drops(spark, data_dir), staging)
    before, truncated_drops = run_concurrently(
        spark,
        lambda: loads.build_warehouse(staging.spread_loads(), warehouse),
        lambda: materialise(
            find_truncated_drops(read_table(spark, data_dir, DROPPED_FILES))
        ),
    )
    after = feeds.withdraw_drops(truncated_drops, staging, warehouse)

    children = before.read(RELATED_TITLES).selectExpr(
        "job_title", "0 AS kept", "1 AS original"
    )
    children = children.union(
        after.read(RELATED_TITLES).selectExpr("job_title", "1", "0")
    )
    child_counts = summarise(
        children,
        by="job_title",
        children_kept="sum(kept)",
        children_removed="sum(original - kept)",
    )
    profile_counts = (
        before.read(JOB_TITLES)
        .toDF("job_title", "old_count")
        .join(after.read(JOB_TITLES), "job_title", "left")
    )
    return profile_counts.join(child_counts, "job_title", "left").fillna(
        {"children_kept": 0, "children_removed": 0}
    )


def rejoin_split_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the related titles that a legacy load split on commas.

    Returns the repaired child rows, each with its number of fragments as ``pieces``.
    """
    return repairs.rejoin_title_fragments(Warehouse.copy_of(spark, data_dir))


def merge_spacing_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge job titles that differ only in whitespace.

    Returns the removed parent rows, each with its canonical title as ``merged_into``.
    """
    return repairs.merge_variants(Warehouse.copy_of(spark, data_dir))


def lookup_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an integer surrogate key to every title in the warehouse, preserving existing keys.

    Returns the updated lookup table. ``old_id`` is null for new titles, and ``in_use`` is false for
    titles that are no longer referenced.
    """
    tables = (JOB_TITLES, RELATED_TITLES, TITLE_LOOKUP)
    return lookups.extend_lookup(Warehouse.copy_of(spark, data_dir, *tables))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse as a compact star schema that stores relations as pairs of integer keys.

    Returns every fact row with its two keys, joined to the titles and count from the dimension table.
    """
    return lookups.decoded_facts(
        lookups.build_star_schema(Warehouse.copy_of(spark, data_dir))
    )


def partitioned_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the warehouse for fast point lookups by title, then look up the default titles.

    One row per child of a matched title; a title without children has one row with a null
    ``id``.
    """
    partitioned = layout.store_by_title(Warehouse.copy_of(spark, data_dir))
    return layout.look_up_titles(partitioned, read_table(spark, data_dir, BASE_TITLES))
