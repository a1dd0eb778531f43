"""Maintain title tables from a stream of delivered lines.

These jobs use no watermark, because files arrive days late and no line may be dropped. Each batch is
aggregated to one row per key and appended, so its cost does not grow with the table. Streaming state
is only needed for deduplication.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from titlemill.functions.identity import format_uuid, row_hash
from titlemill.functions.times import utc_date
from titlemill.operators.grouping import summarise
from titlemill.plans.cleaning.lines import clean_title_rows
from titlemill.sources.datasets import JOB_TITLES, LINE_KEY
from titlemill.storage.tables import Change, Table, TableSet
from titlemill.streaming.repeats import deduplicate_rows, deduplicate_by_key
from titlemill.streaming.runner import start_job


def _aggregate_titles(rows: DataFrame) -> DataFrame:
    # Pack the count and its line key into one struct to avoid shuffling the key twice.
    earliest_count = "min(struct(counted_at.file_id, counted_at.line_no, pdl_count)) FILTER (WHERE counted_at IS NOT NULL)"
    aggregated = summarise(
        rows,
        by="title",
        winner=earliest_count,
        lines="sum(lines)",
        related_count="sum(related_count)",
    )
    counted_at = (
        "IF(winner IS NULL, NULL, struct(winner.file_id, winner.line_no)) AS counted_at"
    )
    return aggregated.selectExpr(
        "title", "winner.pdl_count", "lines", "related_count", counted_at
    )


def _get_latest_counts(rows: DataFrame) -> DataFrame:
    precedence = "modified_at, source_file_id, -bigint(line_no)"
    latest = summarise(
        rows, by="job_title", winner=f"max(struct({precedence}, line_no, pdl_count))"
    )
    return latest.select("job_title", "winner.*")


LIVE_TITLES = Table(
    "live_titles",
    {
        "title": "string",
        "pdl_count": "int",
        "lines": "bigint",
        "related_count": "bigint",
        "counted_at": "struct<file_id: bigint, line_no: int>",
    },
    fold=_aggregate_titles,
)

# The parent table plus the source line of each count. The source columns are null for bootstrapped rows.
LIVE_COUNTS = Table(
    "live_job_titles",
    {
        **JOB_TITLES.columns,
        "source_file_id": "bigint",
        "modified_at": "timestamp",
        "line_no": "int",
    },
    fold=_get_latest_counts,
)

DISTINCT_ROWS = Table(
    "distinct_rows",
    {
        "row_id": "string",
        "title": "string",
        "pdl_count": "int",
        "related": "array<string>",
    },
)

NEW_TITLES = Table(
    "new_titles",
    {
        "title": "string",
        "first_file_id": "bigint",
        "first_day": "date",
        "has_count": "boolean",
    },
    fold=partial(
        summarise,
        by="title",
        first_file_id="min(first_file_id)",
        first_day="min(first_day)",
        has_count="bool_or(has_count)",
    ),
)


def merge_titles(
    title_rows: DataFrame, tables: TableSet, interval: timedelta | None = None
) -> StreamingQuery:
    """Maintain ``LIVE_TITLES``: each title's first count in file order, line count and related title count.

    Each row is exploded into facts: one for the line itself and one per (title, related title) pair.
    State is keyed by fact rather than by title, which spreads frequent titles across tasks and avoids skew.
    Every fact is shuffled, so the title and related title are concatenated to reduce the shuffle size.
    Cleaned titles contain no commas, so the pair can be split again at the first comma.
    """
    exploded = clean_title_rows(title_rows).selectExpr(
        "*", "explode(array_append(related, NULL)) AS related_title"
    )
    line_columns = (
        f"IF(related_title IS NULL, {name}, NULL) AS {name}"
        for name in (*LINE_KEY, "pdl_count")
    )
    facts = exploded.selectExpr(
        *line_columns, "concat_ws(',', title, related_title) AS titles"
    )
    increments = deduplicate_rows(facts).selectExpr(
        "substring_index(titles, ',', 1) AS title",
        "pdl_count",
        "int(titles = title) AS lines",
        "int(titles != title) AS related_count",
        "IF(pdl_count IS NULL, NULL, struct(file_id, line_no)) AS counted_at",
    )
    return _start_append_stream(LIVE_TITLES, increments, tables, interval)


def bootstrap_live_counts(tables: TableSet, job_titles_path: str) -> None:
    """Initialise ``LIVE_COUNTS`` from a stored parent table, unless it is already initialised."""
    txn = tables.begin()
    if not txn.paths(LIVE_COUNTS):
        txn.copy_from(LIVE_COUNTS, job_titles_path)
        txn.publish()


def upsert_counts(
    title_rows: DataFrame, tables: TableSet, interval: timedelta | None = None
) -> StreamingQuery:
    """Upsert into ``LIVE_COUNTS`` the first valid count from each title's most recently modified file.

    Precedence is based on modification time rather than arrival time, so a late-arriving file
    never overwrites newer data.
    """
    updates = clean_title_rows(title_rows, "modified_at").withColumnsRenamed(
        {"title": "job_title", "file_id": "source_file_id"}
    )
    return _start_append_stream(
        LIVE_COUNTS, updates.filter("pdl_count IS NOT NULL"), tables, interval
    )


def append_distinct_rows(
    title_rows: DataFrame, tables: TableSet, interval: timedelta | None = None
) -> StreamingQuery:
    """Append cleaned rows to ``DISTINCT_ROWS``, deduplicated by content hash."""
    digest = row_hash("concat(array(title, string(pdl_count)), related)")
    rows = clean_title_rows(title_rows).selectExpr(
        f"{digest} AS digest", "title", "pdl_count", "related"
    )
    deduplicated = deduplicate_by_key(rows, "digest").selectExpr(
        "*", f"{format_uuid('digest')} AS row_id"
    )
    return _start_append_stream(DISTINCT_ROWS, deduplicated, tables, interval)


def track_new_titles(
    title_rows: DataFrame,
    job_titles: DataFrame,
    tables: TableSet,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``NEW_TITLES``: the delivered titles that are not in the warehouse."""
    known_titles = job_titles.selectExpr("job_title AS title", "true AS known")
    occurrences = clean_title_rows(
        title_rows, f"{utc_date('landed_at')} AS first_day"
    ).selectExpr(
        "title",
        "file_id AS first_file_id",
        "first_day",
        "pdl_count IS NOT NULL AS has_count",
    )

    def append_new_titles(batch: DataFrame, txn: Change) -> None:
        # Use an outer join, because Spark would push an anti join below the aggregation that shrinks the batch.
        titles = NEW_TITLES.fold(batch).join(known_titles, "title", "left")
        txn.write(append={NEW_TITLES: titles.filter("known IS NULL")})

    return start_job(NEW_TITLES.name, occurrences, tables, append_new_titles, interval)


def _start_append_stream(
    table: Table, rows: DataFrame, tables: TableSet, interval: timedelta | None
) -> StreamingQuery:
    def append_batch(batch: DataFrame, txn: Change) -> None:
        txn.write(append={table: batch})

    return start_job(table.name, rows, tables, append_batch, interval)
