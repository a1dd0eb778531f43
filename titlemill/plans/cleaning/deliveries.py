"""Transform each delivery's lines into staging rows and reconcile the row counts."""

from pyspark.sql import DataFrame

from titlemill.functions.text import NO_DATA, is_present
from titlemill.operators.grouping import first_value, summarise
from titlemill.operators.merge import merge_titles
from titlemill.plans.cleaning.lines import clean_title_rows
from titlemill.storage.tables import Snapshot, Table, TableSet
from titlemill.storage.workspace import delete_materialised, materialise

_FILE_TITLE_COLUMNS = {"file_id": "bigint", "title": "string"}

MERGED_TITLES = Table(
    "merged_titles",
    {**_FILE_TITLE_COLUMNS, "pdl_count": "int", "top_related_titles": "array<string>"},
)
UNCOUNTED_TITLES = Table(
    "uncounted_titles",
    {
        **_FILE_TITLE_COLUMNS,
        "lines": "bigint",
        "first_line_no": "int",
        "reason": "string",
    },
)


def merge_deliveries(title_rows: DataFrame) -> DataFrame:
    """Merge to one row per file and clean title. Duplicates affect neither the first count nor the related set."""
    return merge_titles(
        clean_title_rows(title_rows), within=["file_id"], order="line_no"
    ).drop("lines")


def stage_deliveries(title_rows: DataFrame, tables: TableSet) -> Snapshot:
    """Publish the merged titles of all deliveries, including those without a count."""
    return tables.replace({MERGED_TITLES: merge_deliveries(title_rows)})


def stage_counted_titles(title_rows: DataFrame, tables: TableSet) -> Snapshot:
    """Publish the merged titles that have a count, and quarantine the others as ``missing`` or ``invalid``."""
    lines = clean_title_rows(title_rows, f"{is_present('pdl_count')} AS has_cell")
    quarantine_aggs = {
        "lines": "size(collect_set(IF(pdl_count IS NULL, line_no, NULL)))",
        "first_line_no": "min(line_no)",
        "reason": "IF(bool_or(has_cell), 'invalid', 'missing')",
    }
    merged = materialise(
        merge_titles(lines, within=["file_id"], order="line_no", **quarantine_aggs)
    )
    valid = merged.filter("pdl_count IS NOT NULL")
    quarantined = merged.filter("pdl_count IS NULL")
    snapshot = tables.replace({MERGED_TITLES: valid, UNCOUNTED_TITLES: quarantined})
    delete_materialised(merged)
    return snapshot


def find_count_conflicts(title_rows: DataFrame) -> DataFrame:
    """Return titles with conflicting counts within a file. The merge keeps the first count."""
    counts = summarise(
        clean_title_rows(title_rows),
        by=["file_id", "title", "pdl_count"],
        line_no="min(line_no)",
    )
    return summarise(
        counts,
        by=["file_id", "title"],
        kept_count=first_value("pdl_count", "line_no"),
        min_count="min(pdl_count)",
        max_count="max(pdl_count)",
        distinct_counts="count(pdl_count)",
    ).filter("distinct_counts > 1")


def reconcile_row_counts(title_rows: DataFrame) -> DataFrame:
    """Count each file's rows at every step: received, distinct lines, titles, and parent and child rows."""
    exploded = clean_title_rows(title_rows).selectExpr(
        "*", "explode_outer(array_append(related, NULL)) AS related_title"
    )
    # Group to one row per line and one per distinct pair, so the input is read and cleaned only once.
    group_keys = [
        "file_id",
        "title",
        "related_title",
        "IF(related_title IS NULL, line_no, NULL) AS line_no",
    ]
    title_counts = summarise(
        summarise(
            exploded, by=group_keys, copies="count(*)", counts="count(pdl_count)"
        ),
        by=["file_id", "title"],
        received="sum(IF(line_no IS NULL, 0, copies))",
        lines="count(line_no)",
        counted="sum(counts) > 0",
        children="count(related_title)",
    )
    return summarise(
        title_counts,
        by="file_id",
        rows_received="sum(received)",
        lines="sum(lines)",
        no_data_lines=f"sum(IF(title = '{NO_DATA}', lines, 0))",
        titles="count(*)",
        parent_rows="count_if(counted)",
        child_rows="sum(IF(counted, children, 0))",
    )
