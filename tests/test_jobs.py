"""The jobs as a user runs them. All deliveries are made up for the tests."""

import json
from datetime import timedelta

import pytest

from tests.support import Stop, create_df, rows, inject_failure
from titlemill import queries
from titlemill.__main__ import main
from titlemill.operators.merge import ColumnRoles, merge_feed
from titlemill.plans.analysis import views
from titlemill.plans.cleaning import deliveries
from titlemill.plans.exports.queries import export_json
from titlemill.plans.intake.folder import ImportOptions, import_folder
from titlemill.plans.intake.importer import import_drops
from titlemill.plans.intake.staging import Staging
from titlemill.plans.warehouse.increments import load_new_drops
from titlemill.plans.warehouse.loads import append_new_titles, build_warehouse
from titlemill.plans.warehouse.model import Warehouse
from titlemill.sources.datasets import (
    DROPPED_FILES,
    JOB_TITLES,
    STAGED_TITLES,
    TITLE_ROWS,
    read_table,
)
from titlemill.storage.tables import Change, TableSet
from titlemill.streaming.watch import watch_and_load


def test_cli_builds_views_from_landing_files(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    home_dir = str(tmp_path / "home")
    landing_dir.mkdir()
    (landing_dir / "titles.csv").write_text(
        "title,pdl_count,top related titles,\nChef,2,Manager,Cook\nCook,3,manager\n"
    )
    create_df(spark, JOB_TITLES, [("seed", 0)]).write.parquet(
        seed_path := str(tmp_path / "seeds")
    )
    commands = [
        ["start", "--base-titles", seed_path],
        ["import", str(landing_dir), "--settle", "0"],
        ["load"],
        ["analyse"],
    ]
    for command in commands * 2:
        main([home_dir, *command])

    assert rows(spark.table("staging.feed_titles").select("title")) == rows(
        [("chef",), ("cook",)]
    )
    for view in ("top_related_titles", "title_pdl_count"):
        assert rows(spark.table(f"datawarehouse.{view}")) == rows(
            [("chef", 2), ("cook", 1), ("seed", 0)]
        )
    assert rows(spark.table("datawarehouse.manager_titles")) == rows([(3,)])
    assert "manager_titles" in capsys.readouterr().out


def test_cli_imports_loads_reports_and_exports_multipart_delivery(
    spark, tmp_path, capsys
):
    parts_dir = tmp_path / "parts"
    home_dir = str(tmp_path / "home")
    parts_dir.mkdir()
    (parts_dir / "1.csv").write_text("title,pdl_count,\nChef,,Cook\n")
    (parts_dir / "2.csv").write_text("title,pdl_count,\nchef,4,Baker\n")
    export_command = ["export", str(tmp_path / "out")]
    load_commands = (["load", "--new"], ["load", "--replace"])
    for command in (
        ["import-parts", str(parts_dir)],
        *load_commands,
        ["health"],
        export_command,
        ["unused", "--keep=0"],
    ):
        main(
            [
                home_dir,
                "--staging-namespace",
                "part staging",
                "--warehouse-namespace",
                "part house",
                *command,
            ]
        )

    assert rows(spark.table("part_house.job_titles")) == rows([("chef", 4)])
    assert set(rows(spark.read.json(export_command[1]).select("title"))) == {("chef",)}
    stdout = capsys.readouterr().out
    assert (
        "Loaded 1 new files" in stdout
        and "silent_days" in stdout
        and "warehouse/job_titles/part=" in stdout
    )


def test_cli_drains_recleans_withdraws_and_writes_untruncated_reports(spark, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    for n in range(120):
        (landing_dir / f"feed.{n:03d}.csv").write_text(
            f"title,pdl_count\n! Chef,{n}\n" if n < 2 else ""
        )
    output_args = ["--output", str(tmp_path / "reports")]
    for command in (
        ["drain", str(landing_dir), "--settle=0", *output_args],
        ["stale", str(landing_dir), "--older-than=0", *output_args],
        ["health", *output_args],
        ["reclean", "--trim-again"],
        ["import-typed"],
        ["show-typed", "feed", *output_args],
        ["load", "--feed", "feed"],
        ["withdraw", "1"],
        ["restore", str(tmp_path / "restored"), "--where", "drop_id = 2"],
    ):
        main(
            [
                str(tmp_path / "home"),
                "--staging-namespace=",
                "--warehouse-namespace=drained",
                *command,
            ]
        )

    row_counts = {
        name: spark.read.parquet(f"{output_args[1]}/{name}").count()
        for name in ("states", "files", "failing")
    }
    assert row_counts == {"states": 120, "files": 120, "failing": 118}
    typed_df = spark.read.parquet(f"{output_args[1]}/rows").select("title", "pdl_count")
    assert sorted(typed_df.collect()) == [("! Chef", 0), ("! Chef", 1)]
    assert rows(spark.table("drained.job_titles")) == rows([("chef", 1)])
    assert [path.name for path in tmp_path.glob("restored/*/*")] == ["feed.001.csv"]


def test_every_query_has_help_and_can_be_run_by_name(
    spark, data_dirs, tmp_path, capsys
):
    for name in queries.QUERIES:
        for arguments in (["--help"], [name, "--help"]):
            with pytest.raises(SystemExit, match="0"):
                queries.main(arguments)
            assert name in capsys.readouterr().out
    queries.main(
        ["top_related_titles", data_dirs["small"], "--output", str(tmp_path / "top")]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_out_of_order_incremental_loads_match_full_load(spark, data_dirs):
    drops_df = read_table(spark, data_dirs["awkward"], DROPPED_FILES)
    staging = Staging.scratch(spark)
    incremental_warehouse = Warehouse.scratch(spark)
    full_warehouse = Warehouse.scratch(spark)
    for batch_filter in ("hash(drop_id) < 0", "true"):
        log_df = import_drops(drops_df.filter(batch_filter), staging)
        with inject_failure(Change, "publish"), pytest.raises(Stop):
            load_new_drops(staging, incremental_warehouse)
        assert (
            load_new_drops(staging, incremental_warehouse)
            == log_df.filter("outcome = 'imported'").count()
        )
    assert load_new_drops(staging, incremental_warehouse) == 0

    build_warehouse(staging.loads(), full_warehouse)
    for table in Warehouse.shown:
        assert rows(incremental_warehouse.read(table).drop("id")) == rows(
            full_warehouse.read(table).drop("id")
        )


def test_watch_and_load_processes_backlog_then_new_files(spark, tmp_path):
    staging = Staging.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    options = ImportOptions(settle=timedelta(0))
    (tmp_path / "before.csv").write_text("title,pdl_count\nChef,1\n")
    import_folder(str(tmp_path), staging, options)
    (tmp_path / "after.csv").write_text("title,pdl_count\nCook,2\n")

    watcher = watch_and_load(str(tmp_path), staging, warehouse, options)
    try:
        assert ("chef", 1) in rows(warehouse.read(JOB_TITLES))
        while not watcher.recentProgress:
            watcher.awaitTermination(1)
    finally:
        watcher.stop()
    assert rows(warehouse.read(JOB_TITLES)) == rows([("chef", 1), ("cook", 2)])


def test_manager_view_accepts_any_related_title_and_reflects_later_loads(spark):
    warehouse = Warehouse.scratch(spark).in_own_namespace()
    views.create_views(warehouse, related_title="chef's {mate}")
    assert views.read_views(warehouse).isEmpty()
    for load_id, count, expected_mean in ((1, -2, -2), (2, -3, -3)):
        staged_df = create_df(
            spark,
            STAGED_TITLES,
            [(load_id, f"title {load_id}", count, ["chef's {mate}"])],
        )
        append_new_titles(staged_df, warehouse)
        assert rows(views.read_view(warehouse, views.MANAGER_TITLES)) == rows(
            [(expected_mean,)]
        )


def test_merge_feed_accepts_custom_columns_and_rejects_missing_ones(spark):
    feed_df = spark.createDataFrame(
        [(2, "A!", 5.0), (1, " a", None), (3, "a", 6.0)],
        ["n", "job.name", "head`count"],
    )
    assert rows(
        merge_feed(feed_df, ColumnRoles("job.name", "head`count", [], ["n"]))
    ) == rows([("a", 5, 3, [])])
    with pytest.raises(
        ValueError, match="no count column 'size', no list column 'tags'"
    ):
        merge_feed(feed_df, ColumnRoles("job.name", "size", ["tags"], ["n"]))


def test_every_merged_title_is_either_staged_or_quarantined(spark, data_dirs):
    title_rows_df = read_table(spark, data_dirs["awkward"], TITLE_ROWS)
    snapshot = deliveries.stage_counted_titles(title_rows_df, TableSet.scratch(spark))
    staged, quarantined, merged = (
        rows(titles_df.select("file_id", "title"))
        for titles_df in (
            snapshot.read(deliveries.MERGED_TITLES),
            snapshot.read(deliveries.UNCOUNTED_TITLES),
            deliveries.merge_deliveries(title_rows_df),
        )
    )
    assert staged and quarantined and staged + quarantined == merged


@pytest.mark.parametrize("dataset", ["supplied", "awkward", "empty"])
def test_json_export_round_trip(spark, data_dirs, dataset):
    exported_df = export_json(spark, data_dirs[dataset])
    assert rows(exported_df.drop("json_text")) == rows(
        read_table(spark, data_dirs[dataset], STAGED_TITLES)
    )
    for *values, json_text in exported_df.collect():
        assert list(json.loads(json_text).items()) == list(
            zip(STAGED_TITLES.columns, values)
        )
