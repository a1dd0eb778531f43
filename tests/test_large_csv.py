"""Large deliveries are read right wherever the chunks end. All texts, damaged ones too, are made up for the tests."""

import random

import pytest

from tests import plain
from tests.support import rows
from titlemill.functions.csv_text import csv_fields
from titlemill.plans.intake.large_delivery import summarise_deliveries, import_delivery
from titlemill.plans.intake.staging import Staging
from titlemill.sources import large_csv
from titlemill.sources.landing import list_folder, read_spans

HEADER = "title,pdl_count,\n"


@pytest.mark.parametrize("chunk_bytes", [3, 70, 2**20])
def test_parsed_records_are_independent_of_chunk_boundaries(
    spark, tmp_path, chunk_bytes
):
    rng = random.Random(5)
    tokens = [
        "a",
        "é",
        ",",
        ",",
        '"',
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\ufeff",
    ]
    prefixes = [
        "",
        "\ufeff",
        '\ufeff"a\nb",c\n',
        "\ufeff\n \n" + "\n" * 200,
        'a\n"' + "line\n" * 80,
    ]
    expected = []
    for n, prefix in enumerate(prefixes):
        text = prefix + "".join(rng.choices(tokens, k=500))
        (tmp_path / f"{n}.csv").write_bytes(text.encode())
        (header, *records), _ = plain.read_csv(text)
        expected += [(f"{n}.csv", len(header), fields) for fields in records]

    spans_df = large_csv.split_into_record_aligned_spans(
        str(tmp_path), list_folder(spark, str(tmp_path)), chunk_bytes
    )
    assert spans_df.count() > 20 or chunk_bytes > 70
    chunks_df = read_spans(str(tmp_path), spans_df).selectExpr(
        "*", "file_path AS part", "ascii(file_path) AS drop_id"
    )
    records_df = large_csv.data_records(chunks_df, large_csv.describe_parts(chunks_df))
    records_df = records_df.selectExpr(
        "position", "part", "header_fields", csv_fields("record")
    )
    assert [row[1:] for row in sorted(records_df.collect())] == expected


@pytest.mark.parametrize(
    ("ending", "message"),
    [
        ("", "the text ends inside quotes"),
        ('"\nhost,4\n', "a record is too long to be held in one row"),
    ],
)
def test_oversized_record_fails_file_and_logs_root_cause(
    spark, tmp_path, monkeypatch, ending, message
):
    monkeypatch.setattr(large_csv, "MAX_RECORD_BYTES", 100)
    (tmp_path / "a.csv").write_text(
        HEADER + 'chef,1,"two\nlines"\ncook,2,"stray\n' + "baker,3\n" * 100 + ending
    )
    log_df = import_delivery(
        str(tmp_path / "a.csv"), Staging.scratch(spark), chunk_bytes=50
    )
    assert rows(log_df.select("outcome", "message")) == rows([("failed", message)])


@pytest.mark.parametrize("chunk_bytes", [7, 2**20])
def test_part_files_are_imported_once_in_order_with_or_without_header(
    spark, tmp_path, chunk_bytes
):
    (tmp_path / "b.csv").write_text("pdl_count,title,,\n9,Chef,cook,baker\n,alone\n")
    (tmp_path / "a.csv").write_text(HEADER + 'chef,,"Cook"\nchef,2,"a\nb"\nchef,1\n')
    (tmp_path / "c.csv").touch()
    (tmp_path / "d.csv").write_text("2,cook,b")
    (tmp_path / "_SUCCESS").write_text("no part")
    staging = Staging.scratch(spark)
    for _ in range(2):
        log_df = import_delivery(str(tmp_path), staging, chunk_bytes)
        assert rows(log_df.select("outcome", "records_read", "titles_staged")) == rows(
            [("imported", 6, 3)]
        )
    expected = [(1, "chef", 2, 4, 3), (1, "alone", None, 1, 0), (1, "cook", 2, 1, 1)]
    assert rows(summarise_deliveries(staging.current())) == rows(expected)


@pytest.mark.parametrize(
    ("text", "outcome", "message"),
    [
        (HEADER, "empty", None),
        (HEADER + 'a,1\nb,"2\n', "failed", "a.csv: the text ends inside quotes"),
        (
            HEADER + "a,1\nb,2,,\n",
            "failed",
            "a.csv: a record has more fields than the header",
        ),
        ("title\na\n", "failed", "a.csv: there is no pdl_count column"),
    ],
)
def test_empty_or_invalid_delivery_is_logged_and_not_staged(
    spark, tmp_path, text, outcome, message
):
    (tmp_path / "a.csv").write_text(text)
    staging = Staging.scratch(spark)
    log_df = import_delivery(str(tmp_path), staging)
    assert rows(log_df.select("outcome", "records_read", "message")) == rows(
        [(outcome, 0, message)]
    )
    assert staging.loads().isEmpty()
