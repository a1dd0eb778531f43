"""Tests for warehouse writes: ID assignment, quarantine, idempotency and atomicity."""

from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from tests.support import Stop, create_df, rows, inject_failure
from titlemill.operators.constraints import ConstraintError
from titlemill.plans.analysis import stored_counts
from titlemill.plans.intake.staging import Staging
from titlemill.plans.warehouse import (
    history,
    layout,
    loads,
    lookups,
    queries,
    repairs,
    updates,
)
from titlemill.plans.warehouse.model import Warehouse, audit_load
from titlemill.plans.warehouse.startup import initialise_tables
from titlemill.sources.datasets import (
    JOB_TITLES,
    RELATED_TITLES,
    STAGED_TEXT,
    STAGED_TITLES,
    TITLE_LOOKUP,
    read_table,
)
from titlemill.storage.tables import Change


def refresh_counts(staged, warehouse):
    if not warehouse.current().paths(stored_counts.CHILD_COUNTS):
        stored_counts.store_counts(warehouse)
    stored_counts.append_and_refresh(staged, warehouse)


APPEND_JOBS = [
    loads.append_new_titles,
    loads.append_whole_loads,
    loads.append_new_pairs,
    refresh_counts,
]


@pytest.fixture
def staged(spark, data_dirs):
    return read_table(spark, data_dirs["awkward"], STAGED_TITLES)


@pytest.fixture
def warehouse(spark, data_dirs):
    return Warehouse.copy_of(
        spark, data_dirs["awkward"], JOB_TITLES, RELATED_TITLES, TITLE_LOOKUP
    )


def read_warehouse_rows(warehouse):
    return [
        rows(warehouse.read(table))
        for table in (JOB_TITLES, RELATED_TITLES, updates.HASHED_TITLES)
    ]


def assert_new_ids_are_unique_and_higher(before, after):
    new_ids = [row[0] for row in (after - before).elements()]
    assert len(set(new_ids)) == len(new_ids) == max(new_ids) - min(new_ids) + 1
    assert min(new_ids) > max(row[0] for row in before)


@pytest.mark.parametrize("job", APPEND_JOBS)
def test_append_preserves_existing_rows_assigns_higher_ids_and_is_idempotent(
    staged, warehouse, job
):
    parents, children, _ = read_warehouse_rows(warehouse)
    job(staged, warehouse)
    after_first_run = read_warehouse_rows(warehouse)
    assert parents <= after_first_run[0] and children <= after_first_run[1]
    assert_new_ids_are_unique_and_higher(children, after_first_run[1])
    job(staged, warehouse)
    assert read_warehouse_rows(warehouse) == after_first_run


@pytest.mark.parametrize(
    "job", [updates.upsert_counts, updates.upsert_by_hash, updates.replace_lists]
)
def test_update_is_idempotent(staged, warehouse, job):
    before = read_warehouse_rows(warehouse)
    job(staged, warehouse)
    after_first_run = read_warehouse_rows(warehouse)
    job(staged, warehouse)
    assert before != after_first_run == read_warehouse_rows(warehouse)


@pytest.mark.parametrize(
    "job", [loads.build_warehouse, loads.append_whole_loads, updates.replace_lists]
)
def test_failure_before_publish_leaves_warehouse_unchanged(staged, warehouse, job):
    before = read_warehouse_rows(warehouse)
    with inject_failure(Change, "publish"), pytest.raises(Stop):
        job(staged, warehouse)
    assert read_warehouse_rows(warehouse) == before


def test_build_assigns_child_ids_quarantines_missing_counts_and_is_repeatable(
    spark, staged
):
    warehouse = Warehouse.scratch(spark)
    first, second = (loads.build_warehouse(staged, warehouse) for _ in range(2))
    ids = [row.id for row in second.read(RELATED_TITLES).collect()]
    assert (
        min(ids) > 0 and len(set(ids)) == len(ids) == first.read(RELATED_TITLES).count()
    )
    assert ("never counted", "no count") in rows(second.read(loads.QUARANTINED_TITLES))


def test_invalid_text_rows_are_quarantined_with_reason(spark):
    dump = [
        ("a", "1", "{x}"),
        ("a", "1", "{x}"),
        ("b", "no data", "{y}"),
        ("c", "2.0", '{"p, q",p}'),
    ]
    snapshot = loads.build_from_text(
        create_df(spark, STAGED_TEXT, dump), Warehouse.scratch(spark)
    )
    reasons = snapshot.read(loads.QUARANTINED_TEXT).select("title", "reason")
    assert rows(reasons) == rows(
        [("a", "repeated title")] * 2 + [("b", "no valid count")]
    )
    assert snapshot.read(RELATED_TITLES).select("id").distinct().count() == 3


def test_audit_reports_all_constraint_violations(spark):
    transaction = Warehouse.scratch(spark).begin()
    parents = create_df(spark, JOB_TITLES, [("a", 1), ("a", None), (None, 1), ("b", 1)])
    children = create_df(
        spark,
        RELATED_TITLES,
        [(1, "a", "x"), (1, "b", None), (2, "c", "x"), (3, "c", "y")],
    )
    transaction.write(replace={JOB_TITLES: parents, RELATED_TITLES: children})
    with pytest.raises(ConstraintError) as exc_info:
        audit_load(transaction)
    assert exc_info.value.violations == {
        "job_titles primary key": 1,
        "job_titles required values": 2,
        "related_titles foreign key": 2,
        "related_titles primary key": 1,
        "related_titles required values": 1,
    }


def test_committed_loads_add_reported_row_counts(staged, warehouse):
    before = read_warehouse_rows(warehouse)
    added = loads.append_whole_loads(staged, warehouse).selectExpr(
        "sum(parents_added)", "sum(children_added)"
    )
    new_row_counts = [
        (after - previous).total()
        for previous, after in zip(before, read_warehouse_rows(warehouse))
    ]
    assert new_row_counts[:2] == list(added.first())


@pytest.mark.parametrize("dataset", ["supplied", "awkward"])
def test_appended_pairs_get_consecutive_ids(spark, data_dirs, dataset):
    warehouse = Warehouse.copy_of(spark, data_dirs[dataset])
    max_id = max(row.id for row in warehouse.read(RELATED_TITLES).collect())
    appended = loads.append_new_pairs(
        read_table(spark, data_dirs[dataset], STAGED_TITLES), warehouse
    )
    ids = sorted(row.id for row in appended.collect())
    assert ids == list(range(max_id + 1, max_id + 1 + len(ids)))
    orphans = warehouse.read(loads.ORPHAN_PAIRS)
    assert (
        not orphans.isEmpty()
        and orphans.join(warehouse.read(JOB_TITLES), "job_title").isEmpty()
    )


def test_replaced_lists_match_reported_changes(staged, warehouse):
    before = rows(warehouse.read(RELATED_TITLES))
    changes = updates.replace_lists(staged, warehouse).collect()
    after = rows(warehouse.read(RELATED_TITLES))
    affected_titles = {row.job_title for row in changes}
    retained_rows = [(row.kept_id, *row[:2]) for row in changes if row.change == "kept"]
    assert after & before == rows(
        retained_rows + [row for row in before if row[1] not in affected_titles]
    )
    assert sorted(row[1:] for row in after - before) == sorted(
        row[:2] for row in changes if row.change == "added"
    )
    assert_new_ids_are_unique_and_higher(before, after)


def test_incremental_upserts_match_single_batch_upsert(
    spark, data_dirs, staged, warehouse
):
    for batch_filter in ("load_id < 50", "load_id >= 50"):
        updates.upsert_counts(staged.filter(batch_filter), warehouse)
    expected = queries.upsert_job_titles(spark, data_dirs["awkward"]).select(
        *JOB_TITLES.columns
    )
    assert rows(warehouse.read(JOB_TITLES)) == rows(expected)


def test_count_history_is_independent_of_block_count(staged):
    assert rows(history.build_count_history(staged, blocks=2)) == rows(
        history.build_count_history(staged, blocks=7)
    )


def test_title_fragments_are_rejoined_idempotently(spark):
    fragments = [(1, "a", "vp"), (2, "a", " sales"), (30, "a", " east")]
    intact_rows = [
        (31, "b", " other parent"),
        (40, "a", " after a row of another"),
        (41, "a", "no space"),
    ]
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        {RELATED_TITLES: create_df(spark, RELATED_TITLES, fragments + intact_rows)}
    )
    assert rows(repairs.rejoin_title_fragments(warehouse)) == rows(
        [(1, "a", "vp, sales, east", 3)]
    )
    assert repairs.rejoin_title_fragments(warehouse).isEmpty()
    assert rows(warehouse.read(RELATED_TITLES)) == rows(
        [(1, "a", "vp, sales, east"), *intact_rows]
    )


def test_merging_whitespace_variants_reparents_children_and_is_idempotent(spark):
    parents = create_df(
        spark,
        JOB_TITLES,
        [("a b", 1), (" a b", 9), ("a\xa0\tb", 5), ("c ", 1), (" c", 2)],
    )
    variant_children = [
        (1, " a b", "x"),
        (2, "a b", "x"),
        (3, " a b", "y"),
        (4, "a\xa0\tb", "y"),
    ]
    variant_references = [
        (5, " c", "a\xa0\tb"),
        (6, "c ", " a b"),
        (7, "a b", "c "),
        (8, "a b", " c"),
    ]
    children = create_df(spark, RELATED_TITLES, variant_children + variant_references)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace({JOB_TITLES: parents, RELATED_TITLES: children})
    assert [repairs.merge_variants(warehouse).count() for _ in range(2)] == [3, 0]
    expected_children = [
        (2, "a b", "x"),
        (3, "a b", "y"),
        (5, " c", "a b"),
        (8, "a b", " c"),
    ]
    assert read_warehouse_rows(warehouse)[:2] == [
        rows([("a b", 1), (" c", 2)]),
        rows(expected_children),
    ]


def test_extend_lookup_is_append_only_and_idempotent(warehouse):
    before = rows(warehouse.read(TITLE_LOOKUP))
    first_run, second_run = (
        rows(lookups.extend_lookup(warehouse).select("title_id", "title"))
        for _ in range(2)
    )
    assert before <= first_run == second_run == rows(warehouse.read(TITLE_LOOKUP))
    assert_new_ids_are_unique_and_higher(before, first_run)


def test_star_schema_keys_map_one_to_one_to_titles(warehouse):
    facts = lookups.decoded_facts(lookups.build_star_schema(warehouse)).collect()
    mappings = {
        (row[f"{column}_id"], row[column])
        for row in facts
        for column in ("job_title", "related_title")
    }
    keys, titles = map(set, zip(*mappings))
    assert None not in keys and len(keys) == len(titles) == len(mappings)


def test_sharded_layout_preserves_rows_and_sorts_files_by_title(warehouse):
    snapshot = layout.store_by_title(warehouse)
    for table, sharded_table in (
        (JOB_TITLES, layout.SHARDED_PARENTS),
        (RELATED_TITLES, layout.SHARDED_CHILDREN),
    ):
        assert rows(snapshot.read(sharded_table).drop("shard")) == rows(
            snapshot.read(table)
        )
        for file_uri in snapshot.read(sharded_table).inputFiles():
            titles = (
                pq.ParquetFile(urlsplit(file_uri).path).read()["job_title"].to_pylist()
            )
            assert titles == sorted(titles)


def test_title_lookup_returns_same_rows_above_filter_limit(warehouse, monkeypatch):
    snapshot = layout.store_by_title(warehouse, shards=5)
    requested_titles = warehouse.read(JOB_TITLES)
    filter_result = rows(layout.look_up_titles(snapshot, requested_titles))
    monkeypatch.setattr(layout, "MAX_FILTER_TITLES", 2)
    expected = rows(
        requested_titles.join(warehouse.read(RELATED_TITLES), "job_title", "left")
    )
    assert (
        rows(layout.look_up_titles(snapshot, requested_titles))
        == filter_result
        == expected
    )


def test_initialisation_creates_seeds_and_resets_only_its_own_tables(spark, tmp_path):
    staging = Staging(spark, str(tmp_path / "staging"), " Test Staging ")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "Test Warehouse")
    seed_titles = create_df(spark, JOB_TITLES, [("default", 0)])
    for _ in range(2):
        initialise_tables(staging, warehouse, seed_titles)
    assert spark.catalog.databaseExists("test_staging")
    assert rows(spark.table("test_warehouse.job_titles")) == rows(seed_titles)
    assert (
        dict(spark.table("test_warehouse.related_titles").dtypes)
        == RELATED_TITLES.columns
    )

    loads.build_warehouse(
        create_df(spark, STAGED_TITLES, [(1, "chef", 5, ["cook"])]), warehouse
    )
    spark.sql("CREATE TABLE test_warehouse.theirs USING parquet AS SELECT 1 AS n")
    initialise_tables(staging, warehouse, seed_titles)
    assert rows(spark.table("test_warehouse.job_titles")) == rows([("chef", 5)])

    initialise_tables(staging, warehouse, seed_titles, reset=True)
    assert rows(spark.table("test_warehouse.job_titles")) == rows(seed_titles)
    assert spark.table("test_warehouse.related_titles").isEmpty()
    assert spark.table("test_warehouse.theirs").count() == 1
