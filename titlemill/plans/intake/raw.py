"""Ingest files of any schema into the raw table, one row per record, for later transformation."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.functions.csv_text import (
    csv_fields,
    csv_records,
    ends_inside_quotes,
    has_more_fields_than,
)
from titlemill.functions.headers import ROLE_COLUMNS, column_roles, normalise_header
from titlemill.functions.quoting import sql_name, sql_text
from titlemill.functions.text import clean_title, is_present
from titlemill.operators.grouping import summarise
from titlemill.operators.merge import merge_titles
from titlemill.operators.tuning import with_pushdown_barrier
from titlemill.plans.intake.archive import ARCHIVED_CHUNKS
from titlemill.plans.intake.staging import (
    DELIVERY_CELLS,
    DESTINATION_COLUMNS,
    IMPORT_LOG,
    STAGED_ROWS,
    Staging,
)
from titlemill.sources.drops import (
    IS_CSV_DROP,
    RECORD_COUNT_EXPR,
    RECORD_RELATED_EXPR,
    TITLE_CELL,
    WAS_WELL_FORMED,
    split_drops_into_records,
    repartition_large_drop_records,
    well_formed_records,
)
from titlemill.storage.tables import Snapshot, Table, TableSet
from titlemill.storage.workspace import (
    delete_materialised,
    materialise,
    temporary_steps,
)

# Maps the SQL expression for a raw title cell to the expression for the cleaned title.
TitleRule = Callable[[str], str]

_RECORD_COLUMNS = {"drop_id": "bigint", "file_path": "string", "record_no": "int"}

RAW_RECORDS = Table("raw_records", {**_RECORD_COLUMNS, "fields": "array<string>"})
BAD_RECORDS = Table(
    "bad_records",
    {
        **_RECORD_COLUMNS,
        "record": "string",
        "reason": "string",
        "field_count": "int",
        "header_fields": "int",
        "good_records": "bigint",
    },
)

_REJECT_REASONS = f"""
    transform(records, (record, n) -> CASE
        WHEN n = size(records) - 1 AND {ends_inside_quotes("record")} THEN 'open_quote'
        WHEN {has_more_fields_than("record", "size(header)")} THEN 'too_many_fields'
    END) AS reasons
"""
_LANDED_FIELDS = f"""
    IF(record_no = 0, cells, concat(
        transform(cells, cell -> IF({is_present("cell")}, cell, NULL)),
        array_repeat(string(NULL), header_fields - size(cells))
    )) AS fields
"""


def land_records(drops: DataFrame, tables: TableSet) -> None:
    """Append the records of well-formed CSV drops to the raw table, skipping drops already landed.

    Record 0 is the header. In data records, missing values become null and short records are
    padded with nulls to the header length.
    """
    txn = tables.begin()
    records = repartition_large_drop_records(
        _exclude_landed_drops(drops, txn), well_formed_records
    )
    txn.write(append={RAW_RECORDS: _with_fields(records)})
    txn.publish()


def land_archived_files(staging: Staging) -> None:
    """Like ``land_records``, but for archived files that the import log marks as well-formed.

    Large CSV files are archived in record-aligned chunks, and each chunk is landed by a separate task.
    Only per-chunk record counts are combined, to compute the offsets for file-wide record numbers.
    """
    txn = staging.begin()
    pending_drops = _exclude_landed_drops(
        txn.read(IMPORT_LOG).filter(WAS_WELL_FORMED), txn
    )
    chunks = txn.read(ARCHIVED_CHUNKS)
    records_expr = csv_records("CAST(content AS string)")
    split_chunks = chunks.join(pending_drops, "drop_id", "left_semi").selectExpr(
        "drop_id", "start", f"{records_expr} AS records"
    )
    chunk_sizes = split_chunks.selectExpr(
        "*",
        "size(records) AS held",
        f"array_size({csv_fields('get(records, 0)')}) AS width",
    )
    window = "OVER (PARTITION BY drop_id ORDER BY start)"
    offsets = chunk_sizes.selectExpr(
        "drop_id",
        "start",
        f"sum(held) {window} - held AS before",
        f"first(width, true) {window} AS header_fields",
    )
    with temporary_steps(staging.spark):
        chunks_with_offsets = chunks.join(materialise(offsets), ["drop_id", "start"])
        records = chunks_with_offsets.selectExpr(
            "*", f"posexplode_outer({records_expr}) AS (n, record)"
        ).filter("n IS NOT NULL")
        txn.write(
            append={
                RAW_RECORDS: _with_fields(
                    records.selectExpr("*", "before + n AS record_no")
                )
            }
        )
    txn.publish()


def salvage_records(drops: DataFrame, tables: TableSet) -> None:
    """Like ``land_records``, but keep the valid records of malformed files and quarantine the rest."""
    txn = tables.begin()
    records = materialise(
        repartition_large_drop_records(
            _exclude_landed_drops(drops, txn), judged_records
        )
    )
    bad_records = records.filter("reason IS NOT NULL").selectExpr(
        "*", f"size({csv_fields('record')}) AS field_count"
    )
    txn.write(
        append={
            RAW_RECORDS: _with_fields(records.filter("reason IS NULL")),
            BAD_RECORDS: bad_records,
        }
    )
    delete_materialised(records)
    txn.publish()


def judged_records(drops: DataFrame) -> DataFrame:
    """Return every CSV record with its rejection ``reason`` (null if valid) and its drop's valid record count."""
    validated = split_drops_into_records(drops.filter(IS_CSV_DROP)).selectExpr(
        "*", _REJECT_REASONS, "size(header) AS header_fields"
    )
    with_counts = validated.selectExpr(
        "*", "size(filter(reasons, (why, n) -> n > 0 AND why IS NULL)) AS good_records"
    )
    records = with_counts.selectExpr(
        "*", "posexplode(arrays_zip(records, reasons)) AS (record_no, one)"
    )
    return records.selectExpr(
        *_RECORD_COLUMNS,
        "header_fields",
        "good_records",
        "one.records AS record",
        "one.reasons AS reason",
    )


def parse_typed_records(
    raw_records: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Cast data records to the schema in ``columns``, a mapping of normalised name to Spark SQL type.

    Columns are resolved against each file's own header, and missing columns are null. Values that
    fail to cast are also null, but their text is kept in ``misfits`` as ``name=text``.
    """
    names_expr = f"transform(fields, name -> {normalise_header('name')}) AS names"
    positions = ", ".join(
        f"int(array_position(names, {sql_text(name)})) - 1" for name in columns
    )
    headers = raw_records.filter("record_no = 0").selectExpr(
        "drop_id", names_expr, f"array({positions}) AS positions"
    )
    records = raw_records.filter("record_no > 0").join(headers, "drop_id")

    cast_exprs, error_exprs = [], []
    for i, (name, data_type) in enumerate(columns.items()):
        cell = f"get(fields, positions[{i}])"
        cast_exprs.append(f"try_cast({cell} AS {data_type}) AS {sql_name(name)}")
        error_exprs.append(
            f"IF(try_cast({cell} AS {data_type}) IS NULL, concat({sql_text(name)}, '=', {cell}), NULL)"
        )
    return records.selectExpr(
        *_RECORD_COLUMNS,
        *cast_exprs,
        f"array_compact(array({', '.join(error_exprs)})) AS misfits",
    )


def merge_raw_records(
    raw_records: DataFrame, title_rule: TitleRule = clean_title
) -> DataFrame:
    """Build staging rows from the landed title files, using the import's cleaning rules by default."""
    headers = with_pushdown_barrier(
        raw_records.filter("record_no = 0"), *column_roles("fields")
    ).select("drop_id", *ROLE_COLUMNS)
    title_files = headers.filter("title_at IS NOT NULL AND count_at IS NOT NULL")
    cleaning_exprs = (
        f"{title_rule(TITLE_CELL)} AS title",
        RECORD_COUNT_EXPR,
        RECORD_RELATED_EXPR,
    )
    records = (
        raw_records.filter("record_no > 0")
        .join(title_files, "drop_id")
        .selectExpr("*", *cleaning_exprs)
    )
    return merge_titles(
        records, within=["drop_id", "file_path"], order="record_no"
    ).selectExpr("*", *DESTINATION_COLUMNS)


def republish(staging: Staging, title_rule: TitleRule = clean_title) -> None:
    """Reprocess a staging area's raw table and overwrite the staged rows of the same drops.

    No source files are read and the raw table is unchanged. Drops missing from it keep their rows, and
    invalidated drops stay invalidated. The import log is updated with the new title counts.
    """
    txn = staging.begin()
    log = txn.read(IMPORT_LOG)
    imported = txn.read(RAW_RECORDS).join(
        log.filter("outcome = 'imported'"), "drop_id", "left_semi"
    )
    with temporary_steps(staging.spark):
        rows = materialise(merge_raw_records(imported, title_rule))
        reprocessed_drops = materialise(
            summarise(rows, by="drop_id", titles="count(*)")
        )
        for table in (STAGED_ROWS, DELIVERY_CELLS):
            txn.delete(table, reprocessed_drops, "drop_id")
        log = log.join(reprocessed_drops, "drop_id", "left").withColumn(
            "titles_staged", F.coalesce("titles", "titles_staged")
        )
        txn.write(
            append={STAGED_ROWS: rows.selectExpr("*", "NULL AS receipt")},
            replace={IMPORT_LOG: log},
        )
    txn.publish()


def _exclude_landed_drops(drops: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Exclude drops whose header is already in the raw table or the bad records table."""
    for table in (RAW_RECORDS, BAD_RECORDS):
        if snapshot.paths(table):
            drops = drops.join(
                snapshot.read(table).filter("record_no = 0"), "drop_id", "left_anti"
            )
    return drops


def _with_fields(records: DataFrame) -> DataFrame:
    return records.selectExpr("*", f"{csv_fields('record')} AS cells").selectExpr(
        *_RECORD_COLUMNS, _LANDED_FIELDS
    )
