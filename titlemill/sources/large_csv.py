"""Read CSV files of any size in record-aligned chunks, even if values contain line breaks.

Spark's multi-line CSV reader assigns a whole file to one task, because a line break can only be
interpreted once it is known whether it is quoted. This reader splits a file across tasks anyway:

1. For each parser state a chunk could start in, the task scanning it computes the end state and the
   offset at which the first record would end.
2. These state transitions are chained across the file's chunks to find each one's first record boundary.
3. The file is read again, split at those boundaries. No text is shuffled in the process.
"""

import codecs
import re
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from titlemill.functions.csv_text import csv_fields, csv_records, first_record
from titlemill.functions.headers import ROLE_COLUMNS, column_roles
from titlemill.operators.grouping import first_value, summarise
from titlemill.sources.drops import NO_HEADER, NOT_TEXT, OPEN_QUOTE
from titlemill.sources.landing import split_into_fixed_size_spans, read_spans
from titlemill.storage.workspace import materialise

# A record must fit in a single row, with headroom for Spark to process it.
MAX_RECORD_BYTES = 512 * 2**20
RECORD_TOO_LONG = "a record is too long to be held in one row"

CHUNK_TEXT_EXPR = "try_validate_utf8(CAST(content AS string))"

# Parser states between two bytes, each with a prefix that puts the parser in that state. The byte after
# a closing quote is handled the same way as at the start of a field.
_FIELD_START, _UNQUOTED, _QUOTED = range(3)
_PARSER_STATE_PREFIXES = (b",", b"x", b',"')
_CLOSED_QUOTES_PATTERN = re.compile(
    rb'(?:[^"]++|(?<=[,\r\n])"(?:[^"]++|"")*+"|(?<![,\r\n])")*+'
)
_RECORD_END_PATTERN = re.compile(
    rb'(?:[^"\r\n]++|(?<=,)"(?:[^"]++|"")*+"|(?<!,)")*+(?=[\r\n])'
)
_STATE_TRANSITIONS_FIELD = pa.field(
    "effects", pa.list_(pa.struct({"state": "int32", "record_end": "int64"}))
)
_SPANS_SCHEMA = pa.schema(
    {"file_path": "string", "start": "int64", "stop": "int64", "fault": "string"}
)


def split_into_record_aligned_spans(
    folder: str, listed: DataFrame, chunk_bytes: int, tasks: int | None = None
) -> DataFrame:
    """Like ``split_into_fixed_size_spans``, but every span after a file's first starts at a record-ending line break.

    A file that cannot be split this way gets fixed-size spans and a ``fault``. See ``read_spans`` for ``tasks``.
    """
    if chunk_bytes < len(codecs.BOM_UTF8):
        raise ValueError("A chunk must be able to hold a byte-order mark.")
    chunks_by_file = read_spans(
        folder,
        split_into_fixed_size_spans(listed, chunk_bytes),
        _STATE_TRANSITIONS_FIELD,
        _compute_state_transitions,
        tasks,
    ).groupBy("file_path")
    max_span_bytes = MAX_RECORD_BYTES + chunk_bytes
    spans = chunks_by_file.applyInArrow(
        lambda chunks: _split_at_record_boundaries(chunks, max_span_bytes),
        from_arrow_schema(_SPANS_SCHEMA),
    )
    return materialise(listed.join(spans, "file_path"))


def inspect_chunks(chunks: DataFrame) -> DataFrame:
    """Add each chunk's first record (``opening``), size (``bytes``) and ``is_binary`` flag, unless already present.

    Storing chunks with these columns saves ``describe_parts`` a scan of their text.
    """
    if "opening" in chunks.columns:
        return chunks
    decoded = chunks.selectExpr("*", f"{CHUNK_TEXT_EXPR} AS text")
    return decoded.selectExpr(
        "*",
        f"{first_record('text')} AS opening",
        "text IS NULL AS is_binary",
        "octet_length(content) AS bytes",
    ).drop("text")


def describe_parts(chunks: DataFrame) -> DataFrame:
    """Return the ``fault`` or column layout, and the header chunk, for each ``part`` of each delivery.

    The first record of a delivery is a header. The first record of a later part is a header only if it names
    the title and count columns; otherwise it is data, and the part inherits the previous header.
    ``bytes_before`` and ``part_bytes`` are the part's offset and size within the total ``delivery_bytes``.
    """
    # The aggregation sorts its input, so exclude the chunk text from it.
    parts = summarise(
        inspect_chunks(chunks),
        by=["drop_id", "part"],
        opening=first_value("opening", "start"),
        opens_at=first_value("IF(opening IS NULL, NULL, start)", "start"),
        fault=f"coalesce(max(fault), IF(bool_or(is_binary), '{NOT_TEXT}', NULL))",
        part_bytes="coalesce(sum(bytes), 0)",
    ).selectExpr("*", f"{csv_fields('opening')} AS names")
    running_window = "OVER (PARTITION BY drop_id ORDER BY part)"
    with_flags = parts.selectExpr("*", *column_roles("names")).selectExpr(
        *parts.columns,
        f"count(opening) {running_window} = 1 OR title_at + count_at IS NOT NULL AS has_header",
        "count(opening) OVER (PARTITION BY drop_id) = 0 AS is_blank",
    )
    with_header = with_flags.selectExpr(
        "*", f"last(IF(has_header, names, NULL), true) {running_window} AS header"
    )
    return with_header.selectExpr(
        "drop_id",
        "part",
        f"coalesce(fault, IF(is_blank, '{NO_HEADER}', NULL)) AS fault",
        "IF(has_header, opens_at, NULL) AS header_chunk",
        "size(header) AS header_fields",
        *column_roles("header"),
        "part_bytes",
        f"sum(part_bytes) {running_window} - part_bytes AS bytes_before",
        "sum(part_bytes) OVER (PARTITION BY drop_id) AS delivery_bytes",
    )


def data_records(
    chunks: DataFrame, parts: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return each raw data ``record`` of the valid parts, with its ``position`` in the delivery and its header layout.

    The result is partitioned by ``portion`` into roughly equal amounts of text, one partition per core by default.
    """
    num_partitions = (
        num_partitions or chunks.sparkSession.sparkContext.defaultParallelism
    )
    valid_chunks = chunks.drop("fault").join(
        parts.where("fault IS NULL"), ["drop_id", "part"]
    )
    offset_bucket = f"floor((bytes_before + start) / greatest(delivery_bytes, 1) * {num_partitions})"
    with_partition_id = valid_chunks.selectExpr(
        "*", f"int(pmod(hash(drop_id) + {offset_bucket}, {num_partitions})) AS portion"
    )
    repartitioned = with_partition_id.repartitionById(num_partitions, "portion")
    records = repartitioned.selectExpr(
        "*",
        f"posexplode_outer({csv_records('CAST(content AS string)')}) AS (n, record)",
    )
    data_rows = records.where("n > 0 OR n = 0 AND NOT start <=> header_chunk")
    position = "struct(part, start, n) AS position"
    return data_rows.selectExpr(
        "drop_id", "part", position, "record", "header_fields", *ROLE_COLUMNS, "portion"
    )


def _compute_state_transitions(
    content: bytes, start: int
) -> list[tuple[int, int | None]]:
    if start == 0 and content.startswith(codecs.BOM_UTF8):
        content = content.replace(codecs.BOM_UTF8, b",,,", 1)
    transitions = []
    for prefix in _PARSER_STATE_PREFIXES:
        record_match = _RECORD_END_PATTERN.match(text := prefix + content)
        transitions.append(
            (
                _get_parser_state_after(text),
                start + record_match.end() - len(prefix) if record_match else None,
            )
        )
    return transitions


def _get_parser_state_after(text: bytes) -> int:
    if not _CLOSED_QUOTES_PATTERN.fullmatch(text):
        return _QUOTED
    return _UNQUOTED if _CLOSED_QUOTES_PATTERN.fullmatch(text + b'"') else _FIELD_START


def _split_at_record_boundaries(chunks: pa.Table, max_bytes: int) -> pa.Table:
    chunks, state, split_offsets = chunks.sort_by("start"), _FIELD_START, {0}
    file_path, file_size = (
        chunks[column][0].as_py() for column in ("file_path", "size_bytes")
    )

    def build_spans(bounds: list[int | None], fault: str | None = None) -> pa.Table:
        return pa.table(
            list(
                zip(
                    *(
                        (file_path, start, stop, fault)
                        for start, stop in pairwise(bounds)
                    )
                )
            ),
            schema=_SPANS_SCHEMA,
        )

    if chunks["effects"].null_count:
        return build_spans([0, None])
    for transitions in chunks["effects"].to_pylist():
        state, record_end = transitions[state].values()
        split_offsets.add(record_end or 0)
    bounds = [*sorted(split_offsets), file_size]
    if max(stop - start for start, stop in pairwise(bounds)) > max_bytes:
        return build_spans(
            [*chunks["start"].to_pylist(), file_size],
            OPEN_QUOTE if state == _QUOTED else RECORD_TOO_LONG,
        )
    return build_spans(bounds)
