"""Jobs read and shuffle no more than they must, also with odd rows. All texts are made up for the tests."""

import json
from collections.abc import Callable
from pathlib import Path

import pytest

from tests import awkward
from tests.support import create_df, rows, settings
from tests.test_task_memory import generate_lines_df
from titlemill.plans.cleaning.pairs import count_cooccurrences
from titlemill.plans.intake.large_delivery import summarise_deliveries, import_delivery
from titlemill.plans.intake.staging import Staging
from titlemill.sources.datasets import TEXT_CELLS, TITLE_ROWS, stream_table
from titlemill.sources.large_csv import describe_parts, inspect_chunks
from titlemill.storage.tables import TableSet
from titlemill.storage.workspace import materialise
from titlemill.streaming.deliveries import LIVE_TITLES, merge_titles


def run_with_task_metrics[T](spark, job: Callable[[], T]) -> tuple[T, list[dict]]:
    """Run a job and return its result and per-task metrics from the event log."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    (event_log,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local*"
    )
    listener_bus.waitUntilEmpty()
    offset = event_log.stat().st_size
    result = job()
    listener_bus.waitUntilEmpty()
    events = map(json.loads, event_log.read_bytes()[offset:].split(b"\n")[1:-1])
    return result, [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]


def count_rows_read(metrics: list[dict]) -> int:
    return sum(task["Input Metrics"]["Records Read"] for task in metrics)


def make_title_row(
    file_id: int | None, line_no: int | None, *cells: str | None
) -> tuple:
    """Build a ``TITLE_ROWS`` row with null timestamps from a title, a count and the leading list cells."""
    return (
        file_id,
        line_no,
        None,
        None,
        *cells,
        *[None] * (len(TEXT_CELLS) - len(cells)),
    )


def test_import_logs_delivery_without_rescanning_cells(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "title,pdl_count,,\n" + "".join(f"cook {n},{n},a,b\n" for n in range(500))
    )
    log_df, metrics = run_with_task_metrics(
        spark, lambda: import_delivery(str(tmp_path), Staging.scratch(spark))
    )
    assert rows(log_df.select("outcome", "records_read", "titles_staged")) == rows(
        [("imported", 500, 500)]
    )
    assert count_rows_read(metrics) < 50


def test_describe_parts_prunes_content_column_of_materialised_chunks(spark, capsys):
    schema = "drop_id bigint, part string, start bigint, fault string, content binary"
    chunks_df = spark.createDataFrame(
        [(1, "a", 0, None, b"title,pdl_count\nchef,1"), (1, "b", 0, None, b"\xff")],
        schema,
    )
    parts_df = describe_parts(materialise(inspect_chunks(chunks_df)))
    parts_df.explain("formatted")
    assert "content:binary" not in capsys.readouterr().out
    assert rows(parts_df) == rows(describe_parts(chunks_df))


def test_import_log_counts_duplicate_and_empty_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "title,pdl_count,,\n,,,\nNA,x, ,\nchef,1,cook,cook\nchef,1,cook,cook\n\nalone\n"
    )
    staging = Staging.scratch(spark)
    log_df = import_delivery(str(tmp_path), staging)
    assert rows(
        log_df.select("outcome", "records_read", "titles_staged", "message")
    ) == rows([("imported", 5, 3, None)])
    expected = [
        (1, "no data", None, 2, 1),
        (1, "chef", 1, 2, 1),
        (1, "alone", None, 1, 0),
    ]
    assert rows(summarise_deliveries(staging.current())) == rows(expected)


def test_import_log_prioritises_decoding_error_over_malformed_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text("title,pdl_count\nchef,1\ncook,2,too wide\n")
    (tmp_path / "b.csv").write_bytes(b"\xff,3\n")
    log_df = import_delivery(str(tmp_path), Staging.scratch(spark))
    expected = [("failed", 0, 0, "b.csv: the file cannot be read as text")]
    assert rows(
        log_df.select("outcome", "records_read", "titles_staged", "message")
    ) == rows(expected)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_cooccurrences_are_counted_once_without_rescanning_pairs(
    spark, broadcast_bytes
):
    lines_df = generate_lines_df(
        spark, 900, *(f"concat('cook {n} ', id div 3)" for n in range(10))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        actual, metrics = run_with_task_metrics(
            spark, lambda: rows(count_cooccurrences(lines_df))
        )
    num_mentions = 9000
    num_titles = 3000
    num_pairs = 13_500
    assert actual.total() == num_pairs and {row[2:] for row in actual} == {(3, 3, 3)}
    assert count_rows_read(metrics) <= 3 * 900 + num_titles
    rows_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in metrics
    )
    assert rows_shuffled <= 2 * 900 + 2 * num_mentions + 2 * num_titles + 3 * num_pairs


@pytest.mark.parametrize(
    ("min_lines", "rare"), [(3, []), (0, [("baker", "host", 1, 5, 1)])]
)
def test_cooccurrences_include_null_keys_and_deduplicate_lines(spark, min_lines, rare):
    records = [
        *[make_title_row(1, 1, "a", "1", "Chef", "baker", "chef ")] * 2,
        *[make_title_row(1, None, None, None, None, "baker", "chef")] * 2,
        make_title_row(None, None, "a", "1", "chef", "NA", " ", "baker"),
        make_title_row(1, 1, "a", "1", "baker", "host"),
        make_title_row(2, 1, "a", "1", "baker"),
        make_title_row(2, 2),
    ]
    actual_df = count_cooccurrences(create_df(spark, TITLE_ROWS, records), min_lines)
    assert rows(actual_df) == rows([("baker", "chef", 3, 5, 3), *rare])


def append_and_merge(tables: TableSet, folder: Path, records: list[tuple]) -> None:
    awkward.append_file(TITLE_ROWS, records, folder)
    merge_titles(
        stream_table(tables.spark, str(folder), TITLE_ROWS), tables
    ).awaitTermination()


def test_stream_merge_shuffles_narrow_rows(spark, tmp_path):
    tables = TableSet.scratch(spark)
    records = [make_title_row(1, n, f"t{n}", "7", "a") for n in range(500)]
    _, metrics = run_with_task_metrics(
        spark, lambda: append_and_merge(tables, tmp_path, records)
    )
    assert rows(tables.read(LIVE_TITLES).drop("counted_at")) == rows(
        [(f"t{n}", 7, 1, 1) for n in range(500)]
    )
    assert sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in metrics
    ) < 280 * len(records)


def test_stream_merge_handles_commas_blanks_nulls_and_duplicates(spark, tmp_path):
    early = [
        make_title_row(5, 1, "Chef, Head", "9", "a,b", "a", ",", " "),
        make_title_row(5, 2, "chef head", None, "b", "A,B"),
        make_title_row(5, 3, None, "x", " "),
        make_title_row(None, None, "cook", "3"),
    ]
    late = [
        make_title_row(2, 8, "chef head", "12", ",a", "a,"),
        make_title_row(2, 1, ",", None),
        make_title_row(1, 1, "cook", "1", "cook"),
    ]
    tables = TableSet.scratch(spark)
    for records in (early * 2, late + early):
        append_and_merge(tables, tmp_path, records)
    assert rows(tables.read(LIVE_TITLES).collect()) == rows(
        [
            ("chef head", 12, 3, 7, (2, 8)),
            ("no data", None, 2, 1, None),
            ("cook", 3, 2, 1, (None, None)),
        ]
    )
