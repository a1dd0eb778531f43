"""Real landing folders, with files of every kind and size. All, the damaged ones too, are made up for the tests."""

import hashlib
from datetime import timedelta
from queue import Queue

import pytest

from tests.support import rows
from tests.test_intake import HEADER, deliver_file
from titlemill.plans.exports.formats import write_json_lines
from titlemill.plans.intake import archive, folder, raw, typed
from titlemill.plans.intake.drain import FOLDER_STATES, drain_folder, files_to_clear
from titlemill.plans.intake.folder import ImportOptions, import_folder
from titlemill.plans.intake.staging import DELIVERY_CELLS, Staging
from titlemill.plans.warehouse.loads import append_whole_loads, build_warehouse
from titlemill.plans.warehouse.model import Warehouse
from titlemill.plans.warehouse.updates import replace_lists
from titlemill.sources.datasets import RELATED_TITLES
from titlemill.streaming.watch import watch_folder

LONG_VALUE = "line\r\n" * 40 + "end"
# Each file's content, followed by its expected log entry: outcome, records read, titles staged and message.
FILES = {
    "feed.1.csv": (
        "\ufefftitle,pdl_count,,,\rchef,,cook,baker,host\r\nChef!,5,cook\nalone,1",
        "imported",
        3,
        2,
        None,
    ),
    "odd [1]+%41.csv": (HEADER + f'café,2,"{LONG_VALUE}"\n', "imported", 1, 1, None),
    "_a.csv": (HEADER + "under,3\n", "imported", 1, 1, None),
    ".a.csv": (HEADER + "dot,4\n", "imported", 1, 1, None),
    "header.csv": ("\n" * 50 + HEADER, "empty", 0, 0, None),
    "zero.csv": ("", "failed", 0, 0, "there is no header"),
    "blank.csv": (" \n" * 50, "failed", 0, 0, "there is no header"),
    "latin.csv": (
        (HEADER + "a,1\ncafé,1\n").encode("latin-1"),
        "failed",
        0,
        0,
        "the file cannot be read as text",
    ),
    "cut.csv": (HEADER + 'a,1,,,,\nc,"', "failed", 0, 0, "the text ends inside quotes"),
    "wide.csv": (
        "title,some other column\na,1,2\n",
        "failed",
        0,
        0,
        "a record has more fields than the header",
    ),
    "lacking.csv": (
        "title,some other column\na,1\n",
        "failed",
        0,
        0,
        "there is no pdl_count column",
    ),
    "notes.txt.gz": (bytes(range(256)), "ignored", 0, 0, None),
}
EXPECTED_STAGED_ROWS = [
    ("chef", 5, ["baker", "cook", "host"]),
    ("caf", 2, [LONG_VALUE]),
    ("alone", 1, []),
    ("under", 3, []),
    ("dot", 4, []),
]


@pytest.fixture(scope="module", params=[16, 2**20], ids=["in chunks", "whole"])
def staging(request, spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    for name, (content, *_) in FILES.items():
        deliver_file(landing_dir / name, content)
    staging = Staging.scratch(spark).in_own_namespace()
    import_folder(
        str(landing_dir),
        staging,
        ImportOptions(archive=True, chunk_bytes=request.param),
    )
    assert bool(staging.current().paths(DELIVERY_CELLS)) == (request.param == 16)
    return staging


def test_import_log_is_independent_of_chunk_size(staging):
    log_df = staging.log().select(
        "file_path", "outcome", "records_read", "titles_staged", "message"
    )
    assert rows(log_df) == rows([(name, *entry) for name, (_, *entry) in FILES.items()])


def test_staging_views_and_export_have_one_row_per_file_and_title(
    spark, staging, tmp_path, capsys
):
    columns = ["title", "pdl_count", "top_related_titles"]
    write_json_lines(staging.loads(), str(tmp_path / "export"))
    for df in (
        staging.rows(),
        staging.loads(),
        spark.read.json(str(tmp_path / "export")),
    ):
        assert rows(df.select(columns)) == rows(EXPECTED_STAGED_ROWS)
    for feed_df in (
        staging.table("feed"),
        spark.table(f"{staging.namespace}.feed_feed"),
    ):
        assert rows(feed_df.select(columns)) == rows(
            [EXPECTED_STAGED_ROWS[0], EXPECTED_STAGED_ROWS[2]]
        )
        feed_df.explain("formatted")
        assert "= feed_feed)]" in "".join(
            line
            for line in capsys.readouterr().out.splitlines()
            if "PartitionF" in line
        )
    assert rows(staging.table("odd_[1]+%41").select(columns)) == rows(
        [EXPECTED_STAGED_ROWS[1]]
    )


def test_warehouse_jobs_load_complete_related_title_lists(spark, staging):
    expected_pairs = rows(
        [
            (title, related)
            for title, _, related_titles in EXPECTED_STAGED_ROWS
            for related in related_titles
        ]
    )
    append_warehouse = Warehouse.scratch(spark)
    full_warehouse = Warehouse.scratch(spark)
    assert rows(
        append_whole_loads(staging.loads(), append_warehouse).select("committed")
    ) == rows([(True,)] * 4)
    build_warehouse(staging.spread_loads(), full_warehouse)
    replace_lists(staging.loads(), full_warehouse)
    assert (
        rows(append_warehouse.read(RELATED_TITLES).drop("id"))
        == expected_pairs
        == rows(full_warehouse.read(RELATED_TITLES).drop("id"))
    )


def test_archive_restores_every_file_byte_for_byte(staging, tmp_path):
    expected_bytes = {
        name: content if isinstance(content, bytes) else content.encode()
        for name, (content, *_) in FILES.items()
    }
    assert archive.restore_files(staging, str(tmp_path / "restored")) == len(FILES)
    assert {
        path.name: path.read_bytes() for path in tmp_path.glob("restored/*/*")
    } == expected_bytes
    checksums = dict(
        archive.build_archive_manifest(staging)
        .select("file_path", "text_md5")
        .collect()
    )
    assert checksums == {
        name: hashlib.md5(content).hexdigest()
        for name, content in expected_bytes.items()
    }
    restored_texts = dict(
        archive.restore_drops(staging).select("file_path", "file_text").collect()
    )
    assert restored_texts == {
        name: None if isinstance(content, bytes) else content
        for name, (content, *_) in FILES.items()
    }


def test_raw_and_typed_imports_from_archive_are_idempotent_at_any_chunk_size(
    spark, staging
):
    baseline = Staging.scratch(spark)
    typed_tables = Staging.scratch(spark)
    raw.land_records(archive.restore_drops(staging), baseline)
    for _ in range(2):
        raw.land_archived_files(staging)
        typed.import_typed_from_raw(staging.read(raw.RAW_RECORDS), typed_tables)
    raw_df = staging.read(raw.RAW_RECORDS)
    assert rows(raw_df) == rows(baseline.read(raw.RAW_RECORDS))
    assert rows(
        raw.merge_raw_records(raw_df).select("title", "pdl_count", "top_related_titles")
    ) == rows(EXPECTED_STAGED_ROWS)

    feed_df, no_count_df = (
        typed.read_typed_table(typed_tables.current(), name).drop("drop_id")
        for name in ("feed", "lacking")
    )
    assert rows(feed_df.drop("list_cells")) == rows(
        [(1, "chef", None), (2, "Chef!", 5.0), (3, "alone", 1.0)]
    )
    assert (
        rows(no_count_df) == rows([(1, "a", 1, [])])
        and ("some_other_column", "int") in no_count_df.dtypes
    )


def test_import_folder_opens_only_new_files_and_retries_failed_reads(
    spark, tmp_path, monkeypatch, caplog
):
    opened_files = []
    original_read_spans = folder.read_spans
    staging = Staging.scratch(spark)

    def read_with_concurrent_modification(root, spans_df):
        opened_files.append(sorted(row.file_path for row in spans_df.collect()))
        if len(opened_files) == 1:
            deliver_file(tmp_path / "busy.csv", HEADER + "cook,2\n", age=86_400)
        return original_read_spans(root, spans_df)

    monkeypatch.setattr(folder, "read_spans", read_with_concurrent_modification)
    for name in ("first.csv", "busy.csv", "notes.txt"):
        deliver_file(tmp_path / name, HEADER + "chef,1\n")
    logged_files = [
        sorted(row.file_path for row in import_folder(str(tmp_path), staging).collect())
        for _ in range(3)
    ]
    assert logged_files == [["first.csv", "notes.txt"], ["busy.csv"], []]
    assert (
        opened_files == [["busy.csv", "first.csv"], ["busy.csv"]]
        and "such as busy.csv" in caplog.text
    )
    assert rows(staging.rows().select("title")) == rows([("chef",), ("cook",)])


def test_only_archived_unmodified_files_are_clearable_after_drain_and_restart(
    spark, tmp_path
):
    staging = Staging.scratch(spark)
    options = ImportOptions(settle=timedelta(minutes=30), archive=True)
    deliver_file(tmp_path / "earlier.csv", HEADER + "chef,1\n")
    import_folder(str(tmp_path), staging)
    assert files_to_clear(str(tmp_path), staging).isEmpty()

    for name, age in (
        ("new.csv", 3600),
        ("notes.txt", 3600),
        ("old/below.csv", 3600),
        ("growing.csv", 0),
    ):
        deliver_file(tmp_path / name, HEADER + "cook,1\ncook,2\n", age)
    drain_folder(str(tmp_path), staging, options)
    restarted_staging = Staging(spark, staging.folder)
    states_df = restarted_staging.read(FOLDER_STATES).select(
        "file_path", "state", "records_imported", "safe_to_clear"
    )
    assert rows(states_df) == rows(
        [
            ("earlier.csv", "imported", 1, True),
            ("new.csv", "imported", 2, True),
            ("notes.txt", "other_type", 0, True),
            ("growing.csv", "waiting", 0, False),
            ("old", "left", 0, False),
            ("old/below.csv", "left", 0, False),
        ]
    )

    deliver_file(tmp_path / "new.csv", HEADER, age=0)
    clearable_queue = Queue()
    watcher = watch_folder(
        str(tmp_path),
        restarted_staging,
        options,
        on_clearable=lambda files_df: clearable_queue.put(files_df.collect()),
    )
    try:
        assert sorted(row.file_path for row in clearable_queue.get(timeout=120)) == [
            "earlier.csv",
            "notes.txt",
        ]
    finally:
        watcher.stop()
    assert (
        staging.rows().count(),
        staging.log().count(),
        archive.build_archive_manifest(staging).count(),
    ) == (2, 3, 3)
