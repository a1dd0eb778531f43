"""Check that multi-table commits are atomic and that scratch storage is shared and cleaned up safely."""

from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tests.support import create_df, rows
from titlemill.operators.grouping import summarise
from titlemill.plans.warehouse.retention import find_unused_parts
from titlemill.storage import tables as tables_module
from titlemill.storage import workspace
from titlemill.storage.tables import ConcurrentChangeError, SchemaError, Table, TableSet

LEFT = Table("left_side", {"key": "string", "n": "bigint"})
RIGHT = Table("right_side", LEFT.columns, partition_by=("n",))
TOTALS = Table("totals", LEFT.columns, fold=partial(summarise, by="key", n="sum(n)"))


class SampleStore(TableSet):
    shown = (LEFT,)


def append(tables, table, records):
    txn = tables.begin()
    txn.write(append={table: create_df(tables.spark, table, records)})
    return txn.publish()


def test_writes_are_visible_only_after_commit(spark):
    tables = TableSet.scratch(spark)
    old_snapshot = append(tables, LEFT, [("a", 1)])
    txn = tables.begin()
    txn.write(
        append={LEFT: create_df(spark, LEFT, [("b", 2)])},
        replace={RIGHT: create_df(spark, RIGHT, [("c", 3)])},
    )
    assert txn.read(LEFT).count() == 2
    assert (tables.read(LEFT).count(), tables.read(RIGHT).count()) == (1, 0)

    txn.publish()
    assert rows(tables.read(LEFT).union(tables.read(RIGHT))) == rows(
        [("a", 1), ("b", 2), ("c", 3)]
    )
    assert rows(old_snapshot.read(LEFT)) == rows([("a", 1)])


def test_concurrent_commit_is_rejected(spark):
    tables = TableSet.scratch(spark)
    stale_txn = tables.begin()
    stale_txn.write(append={LEFT: create_df(spark, LEFT, [("slow", 1)])})
    append(tables, LEFT, [("quick", 1)])
    with pytest.raises(ConcurrentChangeError):
        stale_txn.publish()
    assert rows(tables.read(LEFT)) == rows([("quick", 1)])


@pytest.mark.parametrize(
    ("table", "expected"), [(RIGHT, [("a", 1)] * 6), (TOTALS, [("a", 6)])]
)
def test_compaction_of_small_parts_preserves_rows(spark, monkeypatch, table, expected):
    monkeypatch.setattr(tables_module, "MAX_PARTS", 4)
    tables = TableSet.scratch(spark)
    for _ in range(6):
        snapshot = append(tables, table, [("a", 1)])
    assert len(snapshot.paths(table)) <= 4
    assert rows(snapshot.read(table)) == rows(expected)


def test_catalog_reflects_each_commit_with_special_characters_in_path(spark, tmp_path):
    tables = SampleStore(spark, str(tmp_path / "a b[1]{x,y}*'%41")).in_own_namespace()
    tables.show()
    for n in range(3):
        assert (
            spark.table(f"{tables.namespace}.left_side").count()
            == n
            == tables.read(LEFT).count()
        )
        append(tables, LEFT, [("a", n)])


def test_unowned_catalog_table_is_not_overwritten(spark):
    tables = SampleStore.scratch(spark).in_own_namespace()
    spark.sql(f"CREATE NAMESPACE {tables.namespace}")
    spark.sql(
        f"CREATE TABLE {tables.namespace}.left_side USING parquet AS SELECT 1 AS theirs"
    )
    with pytest.raises(ValueError, match="left alone"):
        tables.show()
    assert rows(spark.table(f"{tables.namespace}.left_side")) == rows([(1,)])


def test_schema_mismatch_fails_read_append_and_catalog_registration(spark):
    tables = SampleStore.scratch(spark).in_own_namespace()
    append(tables, LEFT, [("a", 1)])
    altered_table = Table(LEFT.name, {"key": "string", "n": "string"})
    with pytest.raises(SchemaError):
        tables.read(altered_table)
    with pytest.raises(SchemaError):
        append(tables, altered_table, [("a", "b")])
    other_store = SampleStore(
        spark, workspace.generate_temp_path(spark, "elsewhere"), tables.namespace
    )
    other_store.shown = (altered_table,)
    with pytest.raises(ValueError, match="has the columns"):
        other_store.show()


def test_new_reader_finds_latest_version(spark):
    tables = TableSet.scratch(spark)
    for version in range(20):
        assert TableSet(spark, tables.folder).current().version == version
        tables.begin().publish()


def test_finished_job_deletes_intermediate_files_and_keeps_result(spark):
    intermediate_paths = []

    @workspace.only_result_kept
    def duplicate_rows(df):
        materialised_df = workspace.materialise(df)
        intermediate_paths.extend(
            Path(urlsplit(uri).path) for uri in materialised_df.inputFiles()
        )
        return materialised_df.union(materialised_df)

    assert duplicate_rows(spark.range(3)).count() == 6
    assert intermediate_paths and not any(path.exists() for path in intermediate_paths)


def test_materialise_uses_checkpoint_dir_and_only_temporary_data_is_deleted(spark):
    retained_df = workspace.materialise(spark.range(3))
    with workspace.temporary_steps(spark):
        path = Path(urlsplit(workspace.materialise(retained_df).inputFiles()[0]).path)
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()
    assert retained_df.count() == 3


def test_delete_materialised_rejects_external_data(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    with pytest.raises(KeyError):
        workspace.delete_materialised(external_df)
    assert external_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_find_unused_parts_returns_only_replaced_and_abandoned_parts_past_retention(
    spark,
):
    tables = TableSet.scratch(spark)
    df = create_df(spark, LEFT, [("a", 1)])
    replaced_paths = tables.replace({LEFT: df, RIGHT: df}).paths(RIGHT)
    abandoned_txn = tables.begin()
    abandoned_txn.write(replace={LEFT: df})
    tables.replace({RIGHT: df})
    active_txn = tables.begin()
    active_txn.write(replace={LEFT: df})

    assert find_unused_parts(tables).isEmpty()
    assert {
        row.folder for row in find_unused_parts(tables, timedelta(0)).collect()
    } == {*replaced_paths, *abandoned_txn.paths(LEFT)}
