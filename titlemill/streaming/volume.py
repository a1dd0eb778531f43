"""Monitor data volume, quality and lateness to detect incomplete or missing deliveries."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from titlemill.functions.times import to_micros, micros_between, utc_date
from titlemill.operators.grouping import summarise
from titlemill.plans.cleaning.lines import clean_title_rows
from titlemill.storage.tables import Change, Table, TableSet
from titlemill.streaming.runner import start_job

LATENESS_THRESHOLD = timedelta(hours=24)

_METRIC_COLUMNS = ("lines", "lines_without_count", "late_lines")
_BLOCK_KEY_COLUMNS = {"day": "date", "file_id": "bigint", "block": "int"}

# Bitmaps of the lines seen so far, one bit per line in blocks of 64. Duplicates set the same bit, so they count once.
SEEN_LINES = Table(
    "seen_lines",
    {**_BLOCK_KEY_COLUMNS, **dict.fromkeys(_METRIC_COLUMNS, "bigint")},
    fold=partial(
        summarise,
        by=list(_BLOCK_KEY_COLUMNS),
        **{metric: f"bit_or({metric})" for metric in _METRIC_COLUMNS},
    ),
)
DAILY_VOLUME = Table(
    "daily_volume",
    {
        "day": "date",
        "lines": "bigint",
        "files": "bigint",
        "lines_without_count": "bigint",
        "late_lines": "bigint",
    },
)


def track_daily_volume(
    title_rows_df: DataFrame,
    tables: TableSet,
    interval: timedelta | None = None,
    late_after: timedelta = LATENESS_THRESHOLD,
) -> StreamingQuery:
    """Maintain ``DAILY_VOLUME``: totals of lines, files, lines without a count and late lines per modification date.

    Late lines are attributed to their modification date, not their arrival date. Each micro-batch
    recomputes totals only from the earliest affected day onward.
    """
    line_bitmaps_df = clean_title_rows(
        title_rows_df, "modified_at", "landed_at"
    ).selectExpr(
        f"{utc_date('modified_at')} AS day",
        "file_id",
        "shiftright(line_no, 6) AS block",
        "shiftleft(1L, line_no & 63) AS lines",
        "IF(pdl_count IS NULL, lines, 0) AS lines_without_count",
        f"IF({micros_between('modified_at', 'landed_at')} > {to_micros(late_after)}, lines, 0) AS late_lines",
    )
    return start_job(
        DAILY_VOLUME.name, line_bitmaps_df, tables, _recompute_daily_volume, interval
    )


def _recompute_daily_volume(batch: DataFrame, change: Change) -> None:
    change.write(append={SEEN_LINES: batch})
    min_epoch_day = (
        change.written(SEEN_LINES).selectExpr("unix_date(min(day))").collect()[0][0]
    )
    if min_epoch_day is None:
        return
    affected_days_filter = f"day >= date_from_unix_date({min_epoch_day})"
    recomputed_df = summarise(
        change.read(SEEN_LINES).filter(affected_days_filter),
        by="day",
        files="count(DISTINCT file_id)",
        **{metric: f"sum(bit_count({metric}))" for metric in _METRIC_COLUMNS},
    )
    unchanged_df = change.read(DAILY_VOLUME).filter(f"NOT ({affected_days_filter})")
    change.write(replace={DAILY_VOLUME: unchanged_df.unionByName(recomputed_df)})
