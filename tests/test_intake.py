"""Importing files, again and after stops. All deliveries, the damaged ones too, are made up for the tests."""

import os
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path
from queue import Queue
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from tests.support import Stop, create_df, rows, settings, inject_failure
from titlemill.plans.intake import (
    archive,
    health,
    housekeeping,
    importer,
    profiles,
    raw,
    resume,
)
from titlemill.plans.intake.folder import (
    ImportOptions,
    import_folder,
    find_lingering_files,
)
from titlemill.plans.intake.staging import STAGED_ROWS, Staging
from titlemill.sources.datasets import (
    DROPPED_FILES,
    IMPORT_ATTEMPTS,
    read_table,
    table_path,
)
from titlemill.sources.drops import (
    inspect_drops,
    repartition_large_drop_records,
    well_formed_records,
)
from titlemill.sources.landing import ManagedLandingFolder
from titlemill.storage.tables import Change, TableSet
from titlemill.streaming.watch import watch_folder

HEADER = "title,pdl_count,top related titles,\n"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


def deliver_file(path: Path, content: str | bytes, age: float = 3600) -> None:
    path.parent.mkdir(exist_ok=True)
    temp_file = path.with_name(".draft")
    temp_file.write_bytes(content if isinstance(content, bytes) else content.encode())
    os.utime(temp_file, (time.time() - age,) * 2)
    temp_file.replace(path)


def drops(spark, *files):
    """Create a DROPPED_FILES DataFrame from (drop ID, path, text, modification time in hours after NOON) tuples."""
    drop_rows = [
        (
            drop_id,
            path,
            False,
            len(text),
            NOON + timedelta(hours=offset_hours),
            NOON,
            text,
        )
        for drop_id, path, text, offset_hours in files
    ]
    return create_df(spark, DROPPED_FILES, drop_rows)


def test_import_folder_processes_each_file_independently_and_once(
    spark, tmp_path, caplog
):
    deliver_file(
        tmp_path / "My Feed.1.csv",
        HEADER + 'Chef!,,Cook\nchef,3,"VP, Sales", cook \nCHEF,4\n',
    )
    deliver_file(tmp_path / "other.csv", "PDL Count,Title\r\n7,NA\r\n")
    deliver_file(tmp_path / "wide.csv", HEADER + "a,1\nb,2,,,\n")
    deliver_file(tmp_path / "binary.csv", b"\xff\xfe")
    deliver_file(tmp_path / "header.csv", HEADER)
    deliver_file(tmp_path / "notes.txt", HEADER + "a,1\n")
    deliver_file(tmp_path / "old" / "below.csv", HEADER + "a,1\n")
    deliver_file(tmp_path / "growing.csv", HEADER + "a,1\n", age=0)
    paths_before = sorted(tmp_path.rglob("*"))
    staging = Staging.scratch(spark).in_own_namespace()

    options = ImportOptions(settle=timedelta(minutes=30), archive=True)
    log_df = import_folder(str(tmp_path), staging, options)
    assert dict(log_df.select("file_path", "outcome").collect()) == {
        "My Feed.1.csv": "imported",
        "other.csv": "imported",
        "wide.csv": "failed",
        "binary.csv": "failed",
        "header.csv": "empty",
        "notes.txt": "ignored",
    }
    assert (
        "2 files failed" in caplog.text
        and "no data records, such as header.csv" in caplog.text
    )
    columns = ["title", "pdl_count", "top_related_titles"]
    assert rows(staging.table("My_Feed").select(columns)) == rows(
        [("chef", 3, ["cook", "vp, sales"])]
    )
    assert rows(spark.table(f"{staging.namespace}.feed_other").select(columns)) == rows(
        [("no data", 7, [])]
    )
    assert archive.restore_drops(staging).count() == 6

    assert import_folder(str(tmp_path), staging, options).isEmpty()
    assert staging.rows().count() == 2
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_complete_file_replaces_truncated_version_and_stale_files_are_reported(
    spark, tmp_path
):
    staging = Staging.scratch(spark)
    for text, age_hours in (("chef,1\nco", 4), ("chef,1\ncook,2\n", 3)):
        deliver_file(tmp_path / "feed.csv", HEADER + text, age=age_hours * 3600)
        import_folder(str(tmp_path), staging, ImportOptions(replace=True))
    assert rows(staging.rows().select("drop_id", "title")) == rows(
        [(2, "chef"), (2, "cook")]
    )

    deliver_file(tmp_path / "recent.csv", HEADER)
    deliver_file(tmp_path / "forgotten.csv", HEADER, age=9 * 3600)
    report_df = find_lingering_files(str(tmp_path), staging, timedelta(hours=2))
    assert rows(report_df) == rows(
        [("feed.csv", 3, "imported"), ("forgotten.csv", 9, None)]
    )


def test_watcher_reimports_path_on_redelivery_but_not_on_restart(spark, tmp_path):
    staging = Staging.scratch(spark)
    log_queue = Queue()
    for count in (1, 2):
        watcher = watch_folder(
            str(tmp_path),
            staging,
            interval=timedelta(seconds=0.2),
            on_handled=lambda log_df: log_queue.put(log_df.collect()),
        )
        try:
            deliver_file(tmp_path / "feed.csv", HEADER + f"chef,{count}\n")
            assert [
                (row.file_path, row.outcome) for row in log_queue.get(timeout=120)
            ] == [("feed.csv", "imported")]
        finally:
            watcher.stop()
    assert rows(staging.table("feed").select("drop_id", "pdl_count")) == rows(
        [(1, 1), (2, 2)]
    )


def test_import_drops_is_atomic_and_idempotent(spark):
    drops_df = drops(spark, (1, "a.csv", HEADER + "chef,1\n", 0))
    staging = Staging.scratch(spark)
    with inject_failure(Change, "publish"), pytest.raises(Stop):
        importer.import_drops(drops_df, staging)
    assert staging.rows().isEmpty() and staging.log().isEmpty()

    assert [importer.import_drops(drops_df, staging).count() for _ in range(2)] == [
        1,
        0,
    ]
    assert (staging.rows().count(), staging.log().count()) == (1, 1)


def test_resume_imports_is_idempotent(spark, data_dirs):
    drops_df = read_table(spark, data_dirs["awkward"], DROPPED_FILES)
    staging = Staging.scratch(spark)
    resume.adopt_attempt_log(
        staging, table_path(data_dirs["awkward"], IMPORT_ATTEMPTS.name)
    )
    imported_ids_df = (
        resume.resume_imports(drops_df, staging)
        .filter("records_imported > 0")
        .select("drop_id")
    )
    staged_rows = rows(staging.rows())
    assert staged_rows and rows(staging.rows().select("drop_id").distinct()) == rows(
        imported_ids_df
    )

    assert resume.resume_imports(drops_df, staging).isEmpty()
    assert rows(staging.rows()) == staged_rows


def test_reload_keeps_latest_version_regardless_of_arrival_order(spark):
    staging = Staging.scratch(spark)
    batches = [
        [
            (1, "a.csv", HEADER + "first,1\n", 1),
            (2, "b.csv", HEADER + "untouched,1\n", 1),
        ],
        [(3, "a.csv", HEADER + "newest,1\n", 5)],
        [
            (4, "a.csv", HEADER + "late,1\n", 3),
            (5, "a.csv", HEADER, 9),
            (6, "b.csv", '"', 9),
        ],
    ]
    for files in batches:
        importer.reload_drops(drops(spark, *files), staging)
    assert rows(staging.rows().select("drop_id", "title")) == rows(
        [(3, "newest"), (2, "untouched")]
    )


def test_valid_and_malformed_records_are_landed_once(spark):
    drops_df = drops(
        spark,
        (1, "a.csv", 'x,\nNA\n1,2,3\n"4,', 0),
        (2, "b.csv", '"x', 0),
        (3, "c.csv", "y\n", 0),
    )
    tables = TableSet.scratch(spark)
    for ingest in (
        raw.land_records,
        raw.salvage_records,
        raw.salvage_records,
        raw.land_records,
    ):
        ingest(drops_df, tables)
    raw_df = tables.read(raw.RAW_RECORDS).drop("file_path")
    assert rows(raw_df) == rows(
        [(1, 0, ["x", ""]), (1, 1, [None, None]), (3, 0, ["y"])]
    )
    bad_records_df = tables.read(raw.BAD_RECORDS).select("record", "reason")
    assert rows(bad_records_df) == rows(
        [("1,2,3", "too_many_fields"), ('"4,', "open_quote"), ('"x', "open_quote")]
    )


def test_parse_typed_records_resolves_columns_per_file_header(spark):
    drops_df = drops(
        spark,
        (1, "a.csv", "Head Count,ok\n7,true\nmany,NA", 0),
        (2, "b.csv", "x,OK\n1,false", 0),
    )
    tables = TableSet.scratch(spark)
    raw.land_records(drops_df, tables)
    typed_df = raw.parse_typed_records(
        tables.read(raw.RAW_RECORDS), {"head_count": "int", "ok": "boolean"}
    ).drop("file_path")
    assert rows(typed_df) == rows(
        [
            (1, 1, 7, True, []),
            (1, 2, None, None, ["head_count=many"]),
            (2, 1, None, False, []),
        ]
    )


def test_files_are_deleted_only_after_archiving(spark):
    drops_df = drops(spark, (1, "a.csv", "\ufeffx\r\n", 0), (2, "a.csv", "", 0))
    landing = ManagedLandingFolder(spark)
    tables = TableSet.scratch(spark)
    landing.receive(drops_df)
    landed_paths = [Path(urlsplit(uri).path) for uri in landing.drops().inputFiles()]
    landing.receive(drops(spark, (3, "old/not archived.csv", "x", 0)))

    for target_class, method_name in (
        (Change, "publish"),
        (ManagedLandingFolder, "clear"),
    ):
        with inject_failure(target_class, method_name), pytest.raises(Stop):
            archive.archive_and_clear(landing, tables)
        assert all(path.exists() for path in landed_paths)

    archive.archive_and_clear(landing, tables)
    assert not any(path.exists() for path in landed_paths)
    assert rows(landing.drops().select("drop_id")) == rows([(3,)])
    assert rows(archive.restore_drops(tables)) == rows(drops_df)
    footers = [
        pq.read_metadata(urlsplit(uri).path)
        for uri in archive.restore_drops(tables).inputFiles()
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_stale_file_threshold_is_configurable(spark):
    drops_df = drops(
        spark, (1, "at the limit.csv", "", -2), (2, "beyond it.txt", "", -3.9)
    )
    report_df = housekeeping.report_stale_files(
        drops_df,
        IMPORT_ATTEMPTS.empty(spark),
        TableSet.scratch(spark),
        timedelta(hours=3),
        NOON + timedelta(hours=1),
    )
    assert rows(report_df) == rows([("beyond it.txt", 2, 4, False)])


def test_inactive_feed_is_flagged(spark):
    files = [
        (1, "gone.csv", HEADER, 0),
        (2, "gone.csv", HEADER, 24),
        (3, "alive.csv", HEADER, 0),
    ]
    log_df = inspect_drops(drops(spark, *files, (4, "alive.csv", '"', 29 * 24)))
    metrics_df = health.compute_daily_feed_metrics(log_df).select(
        "table_name", "failed", "silent_days", "silent_since"
    )
    expected = [
        ("gone", 0, None, None),
        ("gone", 0, 0, 28),
        ("alive", 0, None, None),
        ("alive", 1, 28, 0),
    ]
    assert rows(metrics_df) == rows(expected)


def test_duplicate_drops_and_unresolved_failures_are_reported(spark):
    valid_csv = HEADER + "chef,1\n"
    malformed_csv = HEADER + '"'
    drops_df = drops(
        spark,
        *[
            (1, "mended.csv", malformed_csv, 0),
            (2, "mended.csv", valid_csv, 1),
            (3, "spoilt.csv", malformed_csv, 2),
            (4, "spoilt.csv", valid_csv, 1),
        ],
        *[
            (5, "never.csv", "", 0),
            (6, "never.csv", "", 1),
            (7, "mended.csv", valid_csv, 2),
            (8, "other.txt", valid_csv, 0),
        ],
    )
    assert rows(housekeeping.find_duplicate_drops(drops_df)) == rows(
        [
            (3, "spoilt.csv", 1, False),
            (4, "spoilt.csv", 2, False),
            (7, "mended.csv", 2, True),
        ]
    )
    assert rows(health.find_unresolved_failures(inspect_drops(drops_df))) == rows(
        [
            ("spoilt.csv", 3, "the text ends inside quotes", 1, True),
            ("never.csv", 6, "there is no header", 2, False),
        ]
    )


@pytest.mark.parametrize("long_drop_bytes", [0, 200])
def test_repartitioning_large_drops_preserves_staged_rows_and_log(
    spark, data_dirs, long_drop_bytes
):
    drops_df = read_table(spark, data_dirs["awkward"], DROPPED_FILES)
    baseline = Staging.scratch(spark)
    repartitioned = Staging.scratch(spark)
    importer.import_drops(drops_df, baseline)
    transaction = repartitioned.begin()
    importer.stage_drops(drops_df, transaction, long_drop_bytes)
    assert len(transaction.publish().paths(STAGED_ROWS)) == 2
    assert rows(repartitioned.rows()) == rows(baseline.rows())
    assert rows(repartitioned.log()) == rows(baseline.log())


def test_large_drops_are_repartitioned_without_changing_raw_records_or_profiles(
    spark, monkeypatch
):
    long_text = HEADER + "".join(f'title {n},{n},"a\nb"\n' for n in range(200))
    files = [
        (1, "a.csv", long_text, 0),
        (2, "b.csv", long_text + 'x,1,,,,\n"open', 0),
        (3, "c.csv", HEADER + "a,", 0),
    ]
    drops_df = drops(spark, *files).coalesce(1)

    def ingest_and_profile():
        landed = TableSet.scratch(spark)
        salvaged = TableSet.scratch(spark)
        raw.land_records(drops_df, landed)
        raw.salvage_records(drops_df, salvaged)
        outputs = [
            (landed, raw.RAW_RECORDS),
            (salvaged, raw.RAW_RECORDS),
            (salvaged, raw.BAD_RECORDS),
        ]
        return [
            rows(profiles.column_types(drops_df)),
            *(rows(tables.current().read(table)) for tables, table in outputs),
        ]

    baseline = ingest_and_profile()
    monkeypatch.setattr("titlemill.sources.drops.LONG_DROP_BYTES", 1000)
    assert all(baseline) and ingest_and_profile() == baseline

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitions_df = (
            repartition_large_drop_records(drops_df, well_formed_records)
            .selectExpr("drop_id", "spark_partition_id()")
            .distinct()
        )
        assert dict(partitions_df.groupBy("drop_id").count().collect()) == {1: 8, 3: 1}
