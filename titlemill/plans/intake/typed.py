"""Import arbitrary CSV files into typed tables. A table's schema is inferred from its first file and never evolves.

Tables with the same sequence of column types are partitions of one storage table with positional column names.
An import therefore needs one write per type sequence, regardless of the number of tables.
"""

import hashlib
import logging
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.functions.arrays import let
from titlemill.functions.csv_text import csv_fields
from titlemill.functions.headers import is_list_column, normalise_header
from titlemill.functions.text import is_present, clean_related_list, parse_count
from titlemill.operators.grouping import summarise
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.plans.intake.profiles import COLUMN_TYPE, cell_type
from titlemill.plans.intake.staging import DESTINATION_COLUMNS, feed_predicate
from titlemill.sources.drops import filter_well_formed_drops
from titlemill.storage.tables import Change, Snapshot, Table, TableSet
from titlemill.storage.workspace import materialise, observe_metrics, temporary_steps

logger = logging.getLogger(__name__)

TYPED_SCHEMAS = Table(
    "typed_schemas",
    {"table_name": "string", "columns": "array<string>", "types": "array<string>"},
)
TYPED_LOG = Table(
    "typed_log",
    {
        "drop_id": "bigint",
        "table_name": "string",
        "outcome": "string",
        "bad_column": "string",
    },
)

_SPARK_TYPES = {"INT": "int", "FLOAT": "double", "BOOLEAN": "boolean", "TEXT": "string"}
_MAX_CONCURRENT_WRITES = 8

_MATCHES_TYPE = f"""
    CASE types[i]
        WHEN 'INT' THEN {parse_count("aligned[i]")} IS NOT NULL
        WHEN 'FLOAT' THEN {cell_type("aligned[i]")} IN ('INT', 'FLOAT')
        WHEN 'BOOLEAN' THEN {cell_type("aligned[i]")} = 'BOOLEAN'
        ELSE true
    END
"""
_OUTCOME_EXPR = """
    CASE WHEN stranger IS NOT NULL THEN 'unknown_column' WHEN misfit IS NOT NULL THEN 'wrong_type' ELSE 'appended' END
"""


def import_typed(drops: DataFrame, tables: TableSet) -> None:
    """Append each well-formed CSV file with data to its table, rejecting the whole file on a schema mismatch.

    A new table's schema is inferred from its lowest ``drop_id``, using the narrowest types that fit that file.
    A file matches if all its named columns exist in the table and every value is valid for its column type.
    Missing columns become null. Previously processed drops are skipped.
    """
    txn = tables.begin()
    files = _with_layout(
        filter_well_formed_drops(txn.not_in(TYPED_LOG, drops, "drop_id"))
    )
    records = files.selectExpr(
        "*", "posexplode_outer(records) AS (record_no, record)"
    ).filter("record_no > 0")
    _import_records(records.selectExpr("*", f"{csv_fields('record')} AS fields"), txn)


def import_typed_from_raw(raw_records: DataFrame, tables: TableSet) -> None:
    """Like ``import_typed``, but for files of any size that are already landed in a raw table."""
    txn = tables.begin()
    record_counts = summarise(
        raw_records, by="drop_id", data_records="count_if(record_no > 0)"
    )
    headers = txn.not_in(
        TYPED_LOG, raw_records.filter("record_no = 0"), "drop_id"
    ).join(record_counts, "drop_id")
    files = _with_layout(
        headers.selectExpr("drop_id", "file_path", "fields AS header", "data_records")
    )
    _import_records(
        join_skewed_aggregate(
            raw_records.filter("record_no > 0").drop("file_path"), files, "drop_id"
        ),
        txn,
    )


def read_typed_table(snapshot: Snapshot, name: str) -> DataFrame:
    """Read one typed table: ``drop_id``, ``record_no``, its data columns, and the ``list_cells`` array."""
    schema = snapshot.read(TYPED_SCHEMAS).filter(F.col("table_name") == name).first()
    if schema is None:
        raise KeyError(f"There is no typed table {name!r}.")
    stored = (
        snapshot.read(_build_storage_table(schema.types))
        .filter(feed_predicate(name))
        .drop("table_name", "feed")
    )
    return stored.toDF("drop_id", "record_no", *schema.columns, "list_cells")


def read_typed_log(snapshot: Snapshot) -> DataFrame:
    """Return each file's import outcome and its ``rows_stored`` count."""
    log = snapshot.read(TYPED_LOG)
    drop_id_dfs = (
        snapshot.read(_build_storage_table(types)).select("drop_id")
        for types in _collect_type_sequences(snapshot.read(TYPED_SCHEMAS))
    )
    drop_ids = reduce(
        DataFrame.union,
        drop_id_dfs,
        TYPED_LOG.empty(log.sparkSession).select("drop_id"),
    )
    counts = summarise(drop_ids, by="drop_id", rows_stored="count(*)")
    return log.join(counts, "drop_id", "left").fillna({"rows_stored": 0})


def _import_records(parsed_records: DataFrame, txn: Change) -> None:
    with temporary_steps(txn.home.spark):
        records = materialise(_extract_data_records(parsed_records))
        txn.write(append={TYPED_SCHEMAS: _infer_new_schemas(records, txn)})
        cells_by_name = "transform(columns, name -> get(cells, int(array_position(names, name)) - 1))"
        aligned = records.join(txn.read(TYPED_SCHEMAS), "table_name").selectExpr(
            "*", f"IF(names = columns, cells, {cells_by_name}) AS aligned"
        )
        accepted_files = _validate_and_log_files(aligned, txn).filter(
            "outcome = 'appended'"
        )
        valid_records = aligned.join(accepted_files, "drop_id", "left_semi")
        target_schemas = txn.read(TYPED_SCHEMAS).join(
            accepted_files.select("table_name").distinct(), "table_name", "left_semi"
        )
        for batch in batched(
            _collect_type_sequences(target_schemas), _MAX_CONCURRENT_WRITES
        ):
            txn.write(
                append={
                    _build_storage_table(types): _cast_rows(valid_records, types)
                    for types in batch
                }
            )
    txn.publish()


def _with_layout(files: DataFrame) -> DataFrame:
    """Add each file's target table, ``in_list`` flags, and its named columns' ``names`` and indices (``places``)."""
    prior_occurrences = "size(filter(slice(plain, 1, i), other -> other = name))"
    unique_names = f"transform(plain, (name, i) -> concat_ws('.', name, nullifzero({prior_occurrences})))"
    named_columns = "filter(header, (name, n) -> NOT in_list[n])"
    flagged = files.selectExpr(
        "*", f"transform(header, name -> {is_list_column('name')}) AS in_list"
    )
    return flagged.selectExpr(
        "*",
        *DESTINATION_COLUMNS,
        f"{let('plain', f'transform({named_columns}, name -> {normalise_header('name')})', unique_names)} AS names",
        "filter(sequence(0, size(header) - 1), n -> NOT in_list[n]) AS places",
    )


def _extract_data_records(parsed_records: DataFrame) -> DataFrame:
    """Return each data record with its column ``names``, their ``cells`` (null if missing), and ``list_cells``."""
    return parsed_records.selectExpr(
        *("drop_id", "table_name", "feed", "data_records", "names", "record_no"),
        f"transform(places, n -> IF({is_present('get(fields, n)')}, fields[n], NULL)) AS cells",
        f"{clean_related_list('fields', 'in_list')} AS list_cells",
    )


def _infer_new_schemas(records: DataFrame, txn: Change) -> DataFrame:
    first_records = records.filter("record_no = 1")
    first_drops = summarise(
        first_records,
        by="table_name",
        drop_id="min(drop_id)",
        columns="min_by(names, drop_id)",
    )
    first_drops = materialise(txn.not_in(TYPED_SCHEMAS, first_drops, "table_name"))
    cells = records.join(first_drops, "drop_id", "left_semi").selectExpr(
        "*", "posexplode(cells) AS (column_no, cell)"
    )
    typed_cells = cells.selectExpr("*", f"{cell_type('cell')} AS cell_type")
    column_types = summarise(
        typed_cells, by=["drop_id", "column_no", "data_records"], type=COLUMN_TYPE
    )
    types = summarise(
        column_types,
        by="drop_id",
        types="sort_array(collect_list(struct(column_no, type))).type",
    )
    return first_drops.join(types, "drop_id", "left").withColumn(
        "types", F.expr("coalesce(types, array())")
    )


def _validate_and_log_files(aligned: DataFrame, txn: Change) -> DataFrame:
    """Validate each file against its schema, log the outcome, warn about rejections, and return the log rows."""
    violations = summarise(
        aligned,
        by="drop_id",
        table_name="any_value(table_name)",
        stranger="min(IF(record_no = 1, array_min(array_except(names, columns)), NULL))",
        misfit=f"min(array_min(filter(columns, (name, i) -> aligned[i] IS NOT NULL AND NOT {_MATCHES_TYPE})))",
    )
    log, observation = observe_metrics(
        violations.selectExpr(
            "*",
            f"{_OUTCOME_EXPR} AS outcome",
            "coalesce(stranger, misfit) AS bad_column",
        ),
        refused="count(bad_column)",
    )
    txn.write(append={TYPED_LOG: log})
    if rejected_count := observation.get.get("refused"):
        logger.warning(
            "%d files do not fit their tables. See the log of the typed import.",
            rejected_count,
        )
    return txn.written(TYPED_LOG)


def _collect_type_sequences(schemas: DataFrame) -> list[list[str]]:
    return [types for (types,) in schemas.select("types").distinct().collect()]


def _build_storage_table(types: Sequence[str]) -> Table:
    data_columns = {
        f"column_{i}": _SPARK_TYPES[data_type] for i, data_type in enumerate(types)
    }
    common_columns = {
        "list_cells": "array<string>",
        "table_name": "string",
        "feed": "string",
    }
    name = f"typed_rows_{hashlib.sha256(' '.join(types).encode()).hexdigest()[:16]}"
    return Table(
        name,
        {"drop_id": "bigint", "record_no": "int", **data_columns, **common_columns},
        partition_by=("feed",),
    )


def _cast_rows(aligned: DataFrame, types: Sequence[str]) -> DataFrame:
    cell_exprs = (
        parse_count(f"aligned[{i}]") if data_type == "INT" else f"aligned[{i}]"
        for i, data_type in enumerate(types)
    )
    matching_rows = aligned.filter(F.array_join("types", " ") == " ".join(types))
    return matching_rows.selectExpr(
        "*", *(f"{expr} AS column_{i}" for i, expr in enumerate(cell_exprs))
    )
