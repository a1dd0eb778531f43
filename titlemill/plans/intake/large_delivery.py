"""Import deliveries too large for a single row or machine, with the same results as the small-file import."""

import pyarrow as pa
from pyspark.sql import DataFrame

from titlemill.functions.csv_text import csv_fields, ends_inside_quotes
from titlemill.functions.quoting import sql_text
from titlemill.operators.grouping import summarise
from titlemill.operators.ids import highest_id
from titlemill.operators.tuning import estimate_task_count
from titlemill.plans.intake.importer import write_log
from titlemill.plans.intake.staging import (
    DELIVERY_CELLS,
    DESTINATION_COLUMNS,
    IMPORT_LOG,
    INVALIDATED_DROPS,
    Staging,
)
from titlemill.sources.datasets import FILE_VERSION
from titlemill.sources.drops import (
    CLEANED_COLUMN_EXPRS,
    MISSING_COLUMN_ERROR,
    OPEN_QUOTE,
    TOO_MANY_FIELDS,
)
from titlemill.sources.landing import (
    CHUNK_BYTES,
    list_folder,
    read_spans,
    compute_read_task_count,
)
from titlemill.sources.large_csv import (
    data_records,
    describe_parts,
    inspect_chunks,
    split_into_record_aligned_spans,
)
from titlemill.storage import files
from titlemill.storage.tables import Change, Snapshot
from titlemill.storage.workspace import (
    materialise,
    materialise_with_metrics,
    observe_metrics,
    temporary_steps,
)

# Bytes of text parsed and merged per task. Exploding to one row per cell increases the size more than tenfold.
TASK_TEXT_BYTES = 16 * 2**20

# Exclude the marker and checksum files that writers create alongside part files, such as ``_SUCCESS``.
_IS_PART = (
    "NOT is_directory AND (endswith(file_path, '.csv') OR NOT file_path RLIKE '^[_.]')"
)

# If a delivery has multiple errors, the one with the lowest rank is logged.
_RECORD_ERROR = f"""
    CASE
        WHEN {ends_inside_quotes("record")} THEN struct(1 AS rank, part, '{OPEN_QUOTE}' AS message)
        WHEN size(fields) > header_fields THEN struct(2 AS rank, part, '{TOO_MANY_FIELDS}' AS message)
        WHEN title_at + count_at IS NULL THEN struct(3 AS rank, part, {MISSING_COLUMN_ERROR} AS message)
    END AS fault
"""

# Aggregates over a delivery's cells that the import log requires.
_TOTALS_AGGREGATES = {
    "records": "sum(records)",
    "titles": "count_if(related_title IS NULL)",
    "fault": "min(fault)",
}
_ERROR_TYPE = pa.struct({"rank": "int32", "part": "string", "message": "string"})
_TOTALS_SCHEMA = pa.schema(
    {"drop_id": "int64", "records": "int64", "titles": "int64", "fault": _ERROR_TYPE}
)


def import_delivery(
    path: str, staging: Staging, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Stage a CSV file, or a folder of part files ordered by name, as a single load.

    Later parts may repeat or omit the header. Returns the log row. A version that is already logged
    is skipped, and an unreadable one raises ``OSError`` without being logged.
    """
    spark, change = staging.spark, staging.begin()
    with temporary_steps(spark):
        parts, listing_metrics = materialise_with_metrics(
            list_folder(spark, path).filter(_IS_PART),
            chunks=f"sum(greatest(ceil(try_divide(size_bytes, {chunk_bytes})), 1))",
            modified_at="unix_micros(max(modified_at))",
            size_bytes="sum(size_bytes)",
        )
        modified_at = listing_metrics.get("modified_at")
        size_bytes = listing_metrics.get("size_bytes")
        if size_bytes is None:
            raise FileNotFoundError(f"There are no files at {path}")

        version_exprs = (
            sql_text(files.qualify_path(spark, path)),
            f"timestamp_micros({modified_at})",
            f"{size_bytes}L",
        )
        import_log = change.read(IMPORT_LOG)
        existing_log_rows = import_log.filter(
            " AND ".join(
                f"{name} = {value}" for name, value in zip(FILE_VERSION, version_exprs)
            )
        )
        if not existing_log_rows.isEmpty():
            return existing_log_rows

        drop_id_expr = f"{highest_id(import_log, 'drop_id') + 1}L AS drop_id"
        num_tasks = compute_read_task_count(
            spark, listing_metrics["chunks"], size_bytes
        )
        spans = split_into_record_aligned_spans(path, parts, chunk_bytes, num_tasks)
        raw_chunks = read_spans(path, spans, tasks=num_tasks).selectExpr(
            "*", drop_id_expr, "file_path AS part"
        )
        chunks, read_metrics = materialise_with_metrics(
            inspect_chunks(raw_chunks), unread="count_if(content IS NULL)"
        )
        if read_metrics["unread"]:
            raise OSError(f"{path} has changed or cannot be read.")
        delivery = spark.sql(f"SELECT {drop_id_expr}, {', '.join(version_exprs)}").toDF(
            "drop_id", *FILE_VERSION
        )
        stage_deliveries(materialise(delivery), chunks, change)
    change.publish()
    return change.written(IMPORT_LOG)


def stage_deliveries(deliveries: DataFrame, chunks: DataFrame, change: Change) -> None:
    """Write the merged records and log rows for deliveries keyed by ``drop_id``.

    Chunks are record-aligned and specify their ``part`` unless the delivery is a single file. Each record
    is parsed and cleaned once. Errors are only known after a full read, so a failed delivery's rows are
    still written, then invalidated in the same transaction. Task count, not task size, scales with the input.
    """
    parts, metrics = materialise_with_metrics(
        describe_parts(chunks), text_bytes="sum(part_bytes)"
    )
    num_tasks = estimate_task_count(
        chunks.sparkSession, metrics.get("text_bytes") or 0, TASK_TEXT_BYTES
    )
    parsed_records = data_records(chunks, parts, num_tasks).selectExpr(
        "*", f"{csv_fields('record')} AS fields"
    )
    merged_cells = _merge_cells(
        parsed_records.selectExpr(
            "portion", "drop_id", "position", *CLEANED_COLUMN_EXPRS, _RECORD_ERROR
        ),
        num_tasks,
    )
    totals = _write_cells(
        merged_cells.join(deliveries.selectExpr("*", *DESTINATION_COLUMNS), "drop_id"),
        change,
    )

    if write_log(_build_log_rows(deliveries, parts, totals), change):
        change.write(
            append={
                INVALIDATED_DROPS: change.written(IMPORT_LOG).filter(
                    "outcome = 'failed'"
                )
            }
        )


def summarise_deliveries(snapshot: Snapshot) -> DataFrame:
    """Return ``pdl_count``, the record count and the related title count per imported large delivery and title."""
    return summarise(
        snapshot.not_in(INVALIDATED_DROPS, snapshot.read(DELIVERY_CELLS), "drop_id"),
        by=["drop_id", "title"],
        pdl_count="max(pdl_count)",
        records="sum(records)",
        related_count="count(related_title)",
    )


def _merge_cells(lines: DataFrame, tasks: int) -> DataFrame:
    """Aggregate each delivery and title into one row per related title, plus a summary row.

    The summary row holds the first non-null count, the record count and any error. Each ``portion`` is
    pre-aggregated locally, so a frequent title shuffles each of its rows only once per task.
    """
    # With a plain explode, Spark would add a non-empty filter and evaluate the cleaning expression twice.
    cells = lines.selectExpr(
        "*", "explode_outer(array_append(related, NULL)) AS related_title"
    )
    key_columns = ("title", "related_title", "drop_id")
    title_level_exprs = (
        f"IF(related_title IS NULL, {name}, NULL) AS {name}"
        for name in ("pdl_count", "position", "fault")
    )
    partial_aggregates = summarise(
        cells.selectExpr(*key_columns, "portion", *title_level_exprs),
        by=[*key_columns, "portion"],
        first_count="min(IF(pdl_count IS NULL, NULL, struct(position, pdl_count)))",
        records="count(position)",
        fault="min(fault)",
    )
    return summarise(
        partial_aggregates.repartition(tasks, *key_columns),
        by=key_columns,
        pdl_count="min(first_count).pdl_count",
        records="sum(records)",
        fault="min(fault)",
    )


def _write_cells(cells: DataFrame, change: Change) -> DataFrame:
    """Append merged cells to staging, and return the ``_TOTALS_AGGREGATES`` of each delivery that has cells.

    Totals for a single delivery are observed during the write. Spark cannot group observed metrics, so
    for multiple deliveries the cells are read back and aggregated.
    """
    observed_cells, observation = observe_metrics(
        cells,
        drop_id="IF(min(drop_id) = max(drop_id), min(drop_id), NULL)",
        **_TOTALS_AGGREGATES,
    )
    change.write(append={DELIVERY_CELLS: observed_cells})
    if observation.get.get("drop_id") is None:
        return summarise(
            change.written(DELIVERY_CELLS).filter("related_title IS NULL"),
            by="drop_id",
            **_TOTALS_AGGREGATES,
        )
    return cells.sparkSession.createDataFrame(
        pa.Table.from_pylist([observation.get], _TOTALS_SCHEMA)
    )


def _build_log_rows(
    deliveries: DataFrame, parts: DataFrame, cell_totals: DataFrame
) -> DataFrame:
    part_error_expr = "struct(0 AS rank, part, fault AS message) AS fault"
    part_errors = parts.filter("fault IS NOT NULL").selectExpr(
        "drop_id", part_error_expr
    )
    totals_and_errors = cell_totals.unionByName(part_errors, allowMissingColumns=True)
    totals = summarise(
        totals_and_errors,
        by="drop_id",
        records="sum(records)",
        titles="sum(titles)",
        first_fault="min(fault)",
    )
    return deliveries.join(totals, "drop_id", "left").selectExpr(
        "*",
        "nullif(concat_ws(': ', nullif(first_fault.part, ''), first_fault.message), '') AS message",
        "CASE WHEN message IS NOT NULL THEN 'failed' WHEN records > 0 THEN 'imported' ELSE 'empty' END AS outcome",
        "IF(outcome = 'imported', records, 0) AS records_read",
        "IF(outcome = 'imported', titles, 0) AS titles_staged",
    )
