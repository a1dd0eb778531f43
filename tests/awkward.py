"""Small input tables covering the edge cases that their data contracts allow.

All values, including the corrupted texts, are synthetic.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from titlemill.sources import datasets
from titlemill.storage.tables import Table

PART = Table(
    "part",
    {
        "p_partkey": "bigint",
        "p_name": "string",
        "p_brand": "string",
        "p_type": "string",
        "p_size": "int",
    },
)

CELLS = [
    *(
        None,
        "",
        "NA",
        " NA ",
        "null",
        "Null",
        "nan",
        "#N/A N/A",
        " ",
        "\t\u3000",
        "!!!",
        "no data",
        "No Data!",
    ),
    *(
        "manager",
        "Manager ",
        "\xa0MANAGER\x1f",
        "manager!",
        "! manager",
        "sales\nmanager",
        "a\r\nb",
        "a\rb",
    ),
    *(
        "C++",
        "c#",
        "c",
        "vp, sales",
        'the "boss"',
        '"',
        '""',
        "back\\slash",
        "\\",
        "{x}",
        "#1",
        "a\x00b",
        "\x01a",
    ),
    *(
        "Café",
        "cafe",
        "caf",
        "É",
        "\u212a9",
        "a\xa0b",
        "a  b",
        "\u200bx",
        "\ufeffx",
        "x\u2028",
        "🚀",
        "～",
        "7",
    ),
    "long " * 700,
]
COUNTS = [
    *(
        None,
        "",
        "NA",
        " ",
        "no data",
        "7",
        "007",
        "7.0",
        "+7",
        "-0",
        "-3",
        " 12\n",
        "\u300012",
        "1 2",
        "7.",
        "7.00",
    ),
    *(
        "7.5",
        ".0",
        "1e3",
        "-",
        "٣",
        "\x017",
        "2147483647",
        "2147483648",
        "-2147483648",
        "0" * 30 + "5",
        "9" * 30,
    ),
]
HEADERS = [
    *["title,pdl_count,top related titles,,"] * 6,
    '"title","pdl_count","top related titles",Unnamed: 3,Column E',
    " PDL Count , Title ,notes,notes,",
    "title,title,pdl_count,top related titles,top related titles",
    "title,pdl_count,Top Related Titles, ,unnamed",
    "title,pdl_count,a,a,a.1",
    "title,pdl_count",
    "title,,",
    "pdl_count,,",
    'title,pdl_count,"two\nlines","a,b",',
]
EDGE_CASE_CSV_TEXTS = [
    *(
        None,
        "",
        "\ufeff",
        " \t\r\n\n",
        '"',
        '""',
        ",",
        'title,"pdl',
        "other\n",
        "\ufeff\ufefftitle,pdl_count\nx,1",
    ),
    '\n \ntitle,pdl_count\n" "\n\xa0\n,\n""\n',
    'title,pdl_count,\na"b,1,c"d\n"x"y"z,2, "p\n',
    'title,pdl_count\na,1,\nb,2\n"c,3,,\n',
    "a,b,c,d,e,f\n1,1.,true,TRUE, 7 ,\n-2,.5e3,False,,+8\n",
]
PATHS = [
    *["feed.csv"] * 4,
    *(
        "Feed.csv",
        "feed.2.csv",
        " my feed .x.csv",
        "my_feed.csv",
        ".csv",
        "_a.csv",
        "intitulés.csv",
        "2019.csv",
    ),
    *(
        "a*[b]{c}:%20`'.csv",
        "x" * 300 + ".csv",
        "feed.CSV",
        "feed.txt",
        "feed",
        "old/feed.csv",
    ),
]
TITLE_NAMES = [
    *(
        "no data",
        "manager",
        "manager ",
        "sales manager",
        "Manager",
        "",
        " ",
        "a,b",
        "NULL",
        "null",
        'say "hi"\\',
    ),
    *(
        "engineer",
        "engineers",
        "enginear",
        "egnineer",
        "enginee🚀",
        "enginee～",
        "enginee",
        "engineeer",
        "{x}",
    ),
    *(f"title {n}" for n in range(25)),
]
UNMATCHED_TITLES = [
    "Sales Manager!",
    "sr\nmanagers",
    "!!!",
    "title 1!",
    "gone",
    "new",
    "newer",
    "a\x0bb",
    "a\xa0b",
]
NUMBERS = [0, 1, 2, 2, 3, -1, -4, 2**31 - 1, 2**31 - 2, -(2**31)]
ARRAY_TEXTS = [
    *(
        None,
        "",
        "{}",
        "{{}}",
        "{a,a}",
        '{"vp, sales",b}',
        '{NULL,"NULL",null}',
        '{""}',
        "{,}",
        "{a,}",
        "{ a }",
        "a",
    ),
    *(
        r'{"q\"x","b\\","\n"}',
        '{"a\nb"}',
        '{"open}',
        "{cut",
        '{"{x}"}',
        '{a"b}',
        "{a}\n",
    ),
]

_START = datetime(1969, 12, 30, tzinfo=UTC)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def tables(seed: int = 1) -> dict[Table, list[tuple]]:
    """Generate rows for every input table, in random order."""
    rng = random.Random(seed)
    drops = _generate_drops(rng)
    chain = [f"chain {n:03}" for n in rng.sample(range(1000), 40)]
    all_titles = TITLE_NAMES + UNMATCHED_TITLES
    rows_by_table = {
        datasets.TITLE_ROWS: _generate_title_rows(rng),
        datasets.DROPPED_FILES: drops,
        datasets.IMPORT_ATTEMPTS: _generate_attempts(rng, drops),
        datasets.STAGED_TITLES: _generate_staged_rows(rng),
        datasets.STAGED_TEXT: [
            (f"title {rng.randrange(500)}", rng.choice(COUNTS), rng.choice(ARRAY_TEXTS))
            for _ in range(250)
        ],
        datasets.JOB_TITLES: [(name, rng.choice(NUMBERS)) for name in TITLE_NAMES]
        + list(zip(chain, range(40))),
        datasets.RELATED_TITLES: _generate_child_rows(rng, chain),
        datasets.TITLE_LOOKUP: list(
            zip(_ids(rng, 20), ["unused", *rng.sample(all_titles, 19)])
        ),
        datasets.BASE_TITLES: [
            (name, 5) for name in ("no data", "manager", "gone", "", TITLE_NAMES[-1])
        ],
        PART: [
            (key, *rng.choices(CELLS, k=3), rng.choice([None, *NUMBERS]))
            for key in _ids(rng, 80)
        ],
    }
    return {table: rng.sample(rows, len(rows)) for table, rows in rows_by_table.items()}


def write(
    rows_by_table: Mapping[Table, Sequence[tuple]], data_dir: Path, files: int = 2
) -> str:
    """Write each table as a directory of Parquet files and return the data directory path."""
    for table, rows in rows_by_table.items():
        for n in range(files):
            append_file(table, rows[n::files], data_dir)
    return str(data_dir)


def append_file(table: Table, rows: Sequence[tuple], data_dir: Path) -> Path:
    """Append rows to a table in ``data_dir`` as a new Parquet file and return its path."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table, path)
    return path


def _ids(rng: random.Random, n: int) -> list[int]:
    return [
        rng.choice([-(2**40), 0, 2**60]) + offset
        for offset in rng.sample(range(3 * n), n)
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    return _START + timedelta(
        hours=12 * rng.randrange(8), microseconds=rng.choice([-1, 0, 0, 1])
    )


def _generate_title_rows(rng: random.Random) -> list[tuple]:
    payloads = [
        (
            rng.choice(CELLS),
            rng.choice(COUNTS),
            *(rng.choice([None, rng.choice(CELLS)]) for _ in range(10)),
        )
        for _ in range(250)
    ]
    payloads += [("alone", count, *[None] * 10) for count in (None, "1")] + [
        (None,) * 12
    ]
    rows = [
        (
            file_id,
            line_no,
            _random_timestamp(rng),
            _random_timestamp(rng),
            *rng.choice(payloads),
        )
        for file_id in _ids(rng, 12)
        for line_no in range(1, rng.choice([2, 10, 120]))
    ]
    return rows + rng.choices(rows, k=60)


def _generate_csv_text(rng: random.Random) -> str:
    def format_field(value: str | None) -> str:
        value = value or ""
        is_quoted = rng.random() < 0.1 or any(char in value for char in ',"\r\n')
        return '"' + value.replace('"', '""') + '"' if is_quoted else value

    header = rng.choice(HEADERS)
    records = [header]
    for _ in range(rng.choice([0, 2, 5, 25])):
        cells = [rng.choice(CELLS), rng.choice(COUNTS), *rng.choices(CELLS, k=4)]
        n_fields = rng.choices([min(header.count(",") + 1, 5), 1, 6], [90, 9, 1])[0]
        records.append(",".join(map(format_field, cells[:n_fields])))
    line_end = rng.choice(["\n", "\r\n", "\r", "\n \t\n"])
    return (
        rng.choice(["", "", "\ufeff"])
        + line_end.join(records)
        + rng.choice(["", line_end])
    )


def _generate_drops(rng: random.Random) -> list[tuple]:
    files = [
        (f"odd.{n}.csv", False, _random_timestamp(rng), text)
        for n, text in enumerate(EDGE_CASE_CSV_TEXTS)
    ]
    files.append(("folder.csv", True, _random_timestamp(rng), None))
    for _ in range(110):
        path, landed_at, text = (
            rng.choice(PATHS),
            _random_timestamp(rng),
            _generate_csv_text(rng),
        )
        files.append((path, False, landed_at, text))
        if rng.random() < 0.3:
            files.append(
                (
                    path,
                    False,
                    landed_at,
                    rng.choice([text, None, text[: rng.randrange(len(text))]]),
                )
            )
    return [
        (
            drop_id,
            path,
            is_directory,
            rng.randrange(2),
            _random_timestamp(rng),
            landed_at,
            text,
        )
        for drop_id, (path, is_directory, landed_at, text) in zip(
            _ids(rng, len(files)), files
        )
    ]


def _generate_attempts(rng: random.Random, drops: list[tuple]) -> list[tuple]:
    rows = []
    for attempt_id in _ids(rng, 110):
        _, path, _, size, modified_at, *_ = rng.choice(drops)
        started_at = _random_timestamp(rng)
        for state in rng.sample(
            ["started", "finished", "failed", "Finished"], rng.randint(1, 3)
        ):
            seconds = (
                0
                if state == "started"
                else rng.choice([-5, 3, 600, 600.000001, 601.9, 90000])
            )
            rows.append(
                (
                    attempt_id,
                    state,
                    path,
                    modified_at,
                    size,
                    started_at + timedelta(seconds=seconds),
                )
            )
    return rows + rng.choices(rows, k=20)


def _generate_staged_rows(rng: random.Random) -> list[tuple]:
    def sample_related_titles() -> list | None:
        return (
            rng.choices([None, *TITLE_NAMES, *UNMATCHED_TITLES], k=rng.randrange(7))
            if rng.random() < 0.85
            else None
        )

    rows = []
    for n, load_id in enumerate(_ids(rng, 40)):
        if n < 4:
            rows += [
                (
                    load_id,
                    f"fresh {n} {k}",
                    rng.choice(NUMBERS),
                    sample_related_titles(),
                )
                for k in range(3)
            ]
            continue
        for title in sorted(
            {"manager", *rng.sample(TITLE_NAMES + UNMATCHED_TITLES, 3)}
        ):
            rows.append(
                (
                    load_id,
                    title,
                    rng.choice([None, 1, 1, 1, 2, rng.choice(NUMBERS)]),
                    sample_related_titles(),
                )
            )
        if n % 9 == 0:
            rows.append((load_id, "never counted", None, sample_related_titles()))
    return rows


def _generate_child_rows(rng: random.Random, chain: list[str]) -> list[tuple]:
    pairs = [
        (
            rng.choice([*TITLE_NAMES[:-4], "gone", "new"]),
            rng.choice(TITLE_NAMES[:-2] + UNMATCHED_TITLES),
        )
        for _ in range(150)
    ]
    pairs += [
        (title, related)
        for title in TITLE_NAMES[20:26]
        for related in rng.sample(TITLE_NAMES[:16], 14)
    ]
    pairs += [
        *pairwise([*chain, "manager"]),
        *pairwise(reversed(chain[:6])),
        ("manager", "manager"),
    ]
    pairs += rng.choices(pairs, k=25)
    return [(key, *pair) for key, pair in zip(_ids(rng, len(pairs)), pairs)]
