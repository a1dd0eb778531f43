"""Tests for feed and batch loads, drop withdrawal, reprocessing and typed tables. All files are synthetic."""

from urllib.parse import urlsplit

import pytest

from tests.support import Stop, create_df, rows, inject_failure
from tests.test_intake import HEADER, drops
from titlemill.functions.text import tidy_title
from titlemill.plans.intake import raw, typed
from titlemill.plans.intake.importer import import_drops
from titlemill.plans.intake.staging import Staging
from titlemill.plans.warehouse import feeds, increments, layout, loads
from titlemill.plans.warehouse.model import Warehouse
from titlemill.sources.datasets import JOB_TITLES, RELATED_TITLES, STAGED_TITLES
from titlemill.storage.tables import Change, Snapshot, TableSet


def create_staging(spark, *files) -> Staging:
    """Create a staging area from (file name, CSV body) pairs, assigning drop IDs from 1."""
    staging = Staging.scratch(spark)
    import_drops(
        drops(
            spark,
            *(
                (drop_id, name, HEADER + text, 0)
                for drop_id, (name, text) in enumerate(files, 1)
            )
        ),
        staging,
    )
    return staging


def add(warehouse, *staged_rows):
    transaction = warehouse.begin()
    increments.add_batch(
        create_df(warehouse.spark, STAGED_TITLES, list(staged_rows)), transaction
    )
    return transaction.publish()


def test_load_feed_is_append_only(spark, caplog):
    staging = create_staging(
        spark,
        ("a.csv", "seed,9,x\nchef,,y\n"),
        ("b.csv", "chef,2,z\nseed,8,x\n"),
        ("c.csv", "host,1\n"),
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.replace({JOB_TITLES: create_df(spark, JOB_TITLES, [("seed", 0)])})
    assert feeds.load_feed(staging, "a", warehouse)
    assert rows(warehouse.read(loads.QUARANTINED_TITLES)) == rows(
        [("chef", "no count")]
    )
    assert [feeds.load_feed(staging, name, warehouse) for name in ("b", "b", "A")] == [
        True,
        True,
        False,
    ]

    assert (
        "no staging table 'A'" in caplog.text
        and warehouse.read(loads.QUARANTINED_TITLES).isEmpty()
    )
    assert rows(warehouse.read(JOB_TITLES)) == rows([("seed", 0), ("chef", 2)])
    children_df = warehouse.read(RELATED_TITLES).join(
        warehouse.read(loads.CHILD_SOURCES), "id", "left"
    )
    assert rows(children_df) == rows([(1, "seed", "x", "a"), (2, "chef", "z", "b")])


def test_withdraw_drops_keeps_rows_from_other_sources_when_retried_after_failure(spark):
    truncated_csv = "seed,7\nhost,1,x\nchef,1,cook,bak\n"
    complete_csv = "chef,12,cook,baker\nhost,,y\n"
    staging = create_staging(spark, ("a.csv", truncated_csv), ("a.csv", complete_csv))
    warehouse = Warehouse.scratch(spark)
    seeds = {JOB_TITLES: [("seed", 0)], RELATED_TITLES: [(50, "seed", "own")]}
    warehouse.replace(
        {
            table: create_df(spark, table, seed_rows)
            for table, seed_rows in seeds.items()
        }
    )
    rows_before = rows(
        loads.append_new_rows(staging.spread_loads(), warehouse).read(RELATED_TITLES)
    )

    drop_ids_df = spark.range(1, 2).toDF("drop_id")
    with inject_failure(Change, "delete"), pytest.raises(Stop):
        feeds.withdraw_drops(drop_ids_df, staging, warehouse)
    for _ in range(2):
        snapshot = feeds.withdraw_drops(drop_ids_df, staging, warehouse)
        assert rows(snapshot.read(JOB_TITLES)) == rows([("seed", 0), ("chef", 12)])
        assert rows(snapshot.read(RELATED_TITLES)) == rows(
            [row for row in rows_before if row[2] in ("own", "cook", "baker")]
        )
    assert rows(staging.rows().select("drop_id")) == rows([(2,), (2,)])


@pytest.mark.parametrize("small_batch_rows", [0, 100])
def test_add_batch_loads_pending_pairs_after_another_job_adds_parent(
    spark, monkeypatch, small_batch_rows
):
    monkeypatch.setattr(increments, "SMALL_BATCH_ROWS", small_batch_rows)
    warehouse = Warehouse.scratch(spark)
    add(warehouse, (1, "chef", None, ["cook", "baker"]))
    loads.append_new_rows(
        create_df(spark, STAGED_TITLES, [(2, "chef", 5, ["baker"])]), warehouse
    )
    snapshot = add(warehouse, (3, "host", 1, []))
    assert rows(snapshot.read(RELATED_TITLES)) == rows(
        [(1, "chef", "baker"), (2, "chef", "cook")]
    )


def test_small_batch_prunes_shards_and_rewrites_only_updated_parents(
    spark, data_dirs, monkeypatch
):
    monkeypatch.setattr(layout, "MIN_SHARDS", 8)
    warehouse = Warehouse.copy_of(spark, data_dirs["small"])
    before = warehouse.current()
    add(warehouse, (5, "made up", 5, ["a"]))

    scanned_paths = set()
    original_read_parts = Snapshot.read_parts
    monkeypatch.setattr(
        Snapshot,
        "read_parts",
        lambda *args: scanned_paths.update(args[-1]) or original_read_parts(*args),
    )
    after = add(warehouse, (4, "made up", 4, ["a", "b"]))
    assert not scanned_paths & set(before.paths(RELATED_TITLES)) and set(
        before.paths(JOB_TITLES)
    ) < set(after.paths(JOB_TITLES))

    is_new = "job_title = 'made up'"
    max_id = max(row.id for row in before.read(RELATED_TITLES).collect())
    assert rows(after.read(JOB_TITLES).filter(is_new)) == rows([("made up", 4)])
    children_df = after.read(RELATED_TITLES).filter(is_new).drop("job_title")
    assert rows(children_df) == rows([(max_id + 1, "a"), (max_id + 2, "b")])
    shard_files_df = layout.read_shard_pairs(
        warehouse.begin(), after.read(JOB_TITLES).filter(is_new)
    ).selectExpr("input_file_name()")
    assert (
        len({urlsplit(uri).path.split("/")[-2] for (uri,) in rows(shard_files_df)}) == 1
    )


def test_republish_replaces_only_landed_drops_and_is_idempotent(spark):
    text = "! chef,,cook\nchef,2,baker\n"
    staging = create_staging(spark, ("a.csv", text), ("a.csv", text))
    raw.land_records(
        drops(
            spark,
            (1, "a.csv", HEADER + text, 0),
            (9, "not imported.csv", HEADER + text, 0),
        ),
        staging,
    )
    raw_paths = staging.current().paths(raw.RAW_RECORDS)
    for _ in range(2):
        raw.republish(staging, tidy_title)
        expected = [
            (1, "chef", 2, ["baker", "cook"]),
            (2, " chef", None, ["cook"]),
            (2, "chef", 2, ["baker"]),
        ]
        assert rows(staging.loads()) == rows(expected)
    assert rows(staging.log().select("drop_id", "titles_staged")) == rows(
        [(1, 1), (2, 2)]
    )
    assert staging.current().paths(raw.RAW_RECORDS) == raw_paths


def test_typed_table_enforces_schema_of_first_file(spark, caplog):
    first_file = (5, "pay.1.csv", "Grade,Rate,ok,Rate,\n1,2.5,TRUE,x, A \n")
    later_files = [
        (1, "pay.2.csv", "rate,grade\nNA,3.0\n", 0),
        (2, "pay.3.csv", "grade,ok\n1,true\nhigh,maybe\n", 0),
        (3, "pay.4.csv", "grade,bonus\nhigh,1\n", 0),
    ]
    tables = TableSet.scratch(spark)
    for files in ([(*first_file, 0)], [(*first_file, 0), *later_files]):
        typed.import_typed(drops(spark, *files), tables)

    assert "2 files do not fit" in caplog.text
    rejected = [(2, "wrong_type", "grade", 0), (3, "unknown_column", "bonus", 0)]
    log_df = typed.read_typed_log(tables.current()).drop("table_name")
    assert rows(log_df) == rows(
        [(5, "appended", None, 1), (1, "appended", None, 1), *rejected]
    )
    pay_df = typed.read_typed_table(tables.current(), "pay")
    assert pay_df.dtypes[2:-1] == [
        ("grade", "int"),
        ("rate", "double"),
        ("ok", "boolean"),
        ("rate.1", "string"),
    ]
    assert rows(pay_df) == rows(
        [(5, 1, 1, 2.5, True, "x", ["a"]), (1, 1, 3, None, None, None, [])]
    )
