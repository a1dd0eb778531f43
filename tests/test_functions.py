"""The rules for single values, against plain Python. All odd and broken texts are made up for the tests."""

import hashlib
import io
import sys
import uuid
from datetime import date
from itertools import product

import pandas as pd
import pyarrow as pa
import pytest

from tests import awkward, plain
from titlemill.functions import (
    array_text,
    arrays,
    csv_text,
    headers,
    identity,
    numbers,
    text,
    times,
)
from titlemill.functions.quoting import sql_name, sql_text


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression over the given values of column ``x``."""

    def evaluate_expression(expression, values, arrow_type=None):
        input_df = spark.createDataFrame(
            pa.table({"n": range(len(values)), "x": pa.array(values, arrow_type)})
        )
        return (
            input_df.selectExpr("n", f"{expression} AS y")
            .toArrow()
            .sort_by("n")["y"]
            .to_pylist()
        )

    return evaluate_expression


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


CELLS = [
    *awkward.CELLS,
    "İSTANBUL",
    "ΟΔΟΣ",
    "ΟΔΟΣ ",
    "ẞ",
    *text.MISSING_MARKERS,
    *generate_all_strings("A~é! \xa0\x7f\n", 3),
]


def test_whitespace_handling_matches_python(evaluate):
    assert text.WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )
    padded = [
        template.format(chr(code_point))
        for code_point in range(0x3100)
        for template in ("{}x", "x{}", "{}")
    ]
    assert evaluate(text.trim_white_space("x"), padded) == [
        value.strip() for value in padded
    ]
    assert evaluate(text.is_blank("x"), padded) == [value.isspace() for value in padded]


def test_clean_title(evaluate):
    assert evaluate(text.clean_title("x"), CELLS) == list(map(plain.clean_title, CELLS))


def test_clean_title_does_not_retrim_and_matches_null_markers_exactly(evaluate):
    cells = ["! Foo", "Co-Founder", " NA ", "NA", "!!!", "Bé x"]
    assert evaluate(text.clean_title("x"), cells) == [
        " foo",
        "cofounder",
        "na",
        "no data",
        "no data",
        "b x",
    ]


def test_parse_count(evaluate):
    cells = [*awkward.COUNTS, *generate_all_strings("07.+- \xa0", 4)]
    assert evaluate(text.parse_count("x"), cells) == list(map(plain.valid_count, cells))


def test_clean_related_list(evaluate):
    lists = [CELLS, [], [None], ["a", "a"]]
    assert evaluate(text.clean_related_list("x"), lists) == list(
        map(plain.related_list, lists)
    )
    assert evaluate(
        text.clean_related_list("x", "array(false, true, true)"),
        [["A", "B", "NA", "D"]],
    ) == [["b"]]


def test_csv_parsing_matches_reference_parser(evaluate):
    texts = [
        *generate_all_strings('a," \n', 7),
        *generate_all_strings('a,"\r\n\t\ufeff', 5),
    ]
    records_expr = csv_text.csv_records("x")
    fields_expr = (
        f"transform({records_expr}, record -> {csv_text.csv_fields('record')})"
    )
    has_unclosed_quote = f"coalesce({csv_text.ends_inside_quotes(f'try_element_at({records_expr}, -1)')}, false)"
    has_extra_fields = f"transform({records_expr}, record -> {csv_text.has_more_fields_than('record', '2')})"
    expected = list(map(plain.read_csv, texts))
    assert (
        list(zip(evaluate(fields_expr, texts), evaluate(has_unclosed_quote, texts)))
        == expected
    )
    assert evaluate(has_extra_fields, texts) == [
        [len(record) > 2 for record in records] for records, _ in expected
    ]


def test_csv_fields_and_null_markers_match_pandas(evaluate):
    lines = [
        "a,b",
        '"x ""y"" z","l1\nl2"',
        'p"q, r ',
        "short",
        *(f"{marker},1" for marker in text.MISSING_MARKERS),
    ]
    content = "\r\n\n".join(lines)
    fields_expr = f"transform({csv_text.csv_fields('record')}, cell -> IF({text.is_present('cell')}, cell, '?'))"
    (records,) = evaluate(
        f"transform({csv_text.csv_records('x')}, record -> {fields_expr})", [content]
    )
    expected = pd.read_csv(io.StringIO(content), dtype=str).fillna("?").values.tolist()
    assert [[*record, "?"][:2] for record in records[1:]] == expected


def test_very_long_values_do_not_overflow_the_stack(evaluate):
    value = 'a"\\,\n' * 200_000
    record = '"' + value.replace('"', '""') + '"' + ",x" * 100_000
    (fields,) = evaluate(
        csv_text.csv_fields(f"{csv_text.csv_records('x')}[0]"), [record]
    )
    assert fields == [value, *["x"] * 100_000]
    assert evaluate(
        array_text.from_array_text(array_text.to_array_text("x")), [fields]
    ) == [fields]


def test_array_text_round_trip(evaluate):
    lists = [
        None,
        [],
        [None],
        [""],
        ["NULL", "nUll"],
        awkward.CELLS,
        generate_all_strings('a{},"\\ \n', 3),
    ]
    assert (
        evaluate(array_text.from_array_text(array_text.to_array_text("x")), lists)
        == lists
    )


def test_malformed_array_text_parses_to_null(evaluate):
    malformed = [
        "",
        "a",
        "{",
        "{a,}",
        "{,}",
        "{{}}",
        '{"a}',
        '{a"b}',
        '{"a"b}',
        "{a\\b}",
        "{a}\n",
    ]
    assert evaluate(array_text.from_array_text("x"), malformed) == [None] * len(
        malformed
    )


def test_split_at_commas_ignores_quotes(evaluate):
    texts = ['{"vp, sales",NULL}', "{}", None, '{"",a}']
    assert evaluate(array_text.split_at_commas("x"), texts) == [
        ["vp", " sales", "NULL"],
        [],
        [],
        ["", "a"],
    ]


def test_array_group_by_groups_elements_by_key(evaluate):
    items_expr = "transform(x, (key, n) -> struct(key, n))"
    groups = evaluate(
        arrays.array_group_by(items_expr, "key", "same.n"),
        [["a"], ["b", "a", "b", "c", "b"]],
    )
    assert groups == [[[0]], [[1], [0, 2, 4], [3]]]


def test_column_roles(evaluate):
    header_rows = [
        [
            " PDL Count",
            "Title",
            "title",
            "",
            "Unnamed: 4",
            "Column F",
            "Top Related Titles",
        ],
        ["x"],
    ]
    assert evaluate(f"struct({', '.join(headers.column_roles('x'))})", header_rows) == [
        {
            "title_at": 1,
            "count_at": 0,
            "in_list": [False, False, False, True, True, True, False],
        },
        {"title_at": None, "count_at": None, "in_list": [False]},
    ]


def test_staging_table_name(evaluate):
    paths = [" Vendor Titles .2.csv", "2019_titles.csv", ".csv"]
    assert evaluate(headers.staging_table_name("x"), paths) == [
        "Vendor_Titles",
        "2019_titles",
        "",
    ]


def test_row_id_is_md5_of_concatenated_values(evaluate):
    expected = uuid.UUID(bytes=hashlib.md5("é,nan,".encode()).digest())
    assert evaluate(
        identity.format_uuid(identity.row_hash("x")), [["é", None, ""]]
    ) == [str(expected)]


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ("(2, 1), (3, 1)", 3),
        ("(-2, 1), (-3, 1)", -3),
        ("(2147483647, 5000000000)", 2147483647),
        ("(2000000000, 1000000001), (2000000001, 1000000000)", 2000000000),
    ],
)
def test_rounded_mean_is_exact(spark, values, mean):
    assert (
        spark.sql(
            f"SELECT {numbers.rounded_mean('x', 'w')} FROM VALUES {values} AS t(x, w)"
        ).first()[0]
        == mean
    )


def test_utc_date_ignores_the_session_time_zone(evaluate):
    dates = evaluate(times.utc_date("timestamp_micros(x)"), [-1, 0, 86_399_999_999])
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]


def test_quoted_literals_and_identifiers_round_trip(spark):
    value = "it's a \\ `b`.c ${env:HOME} \\u0041 %\n--"
    result_df = spark.sql(f"SELECT {sql_text(value)} AS {sql_name('a`.b')}")
    assert (result_df.columns, result_df.first()[0]) == (["a`.b"], value)
