"""Supplier feed health reports. Each accepts either the import log or drops that were inspected but not imported."""

from pyspark.sql import DataFrame

from titlemill.functions.headers import staging_table_name
from titlemill.functions.times import utc_date
from titlemill.operators.grouping import summarise
from titlemill.storage.workspace import materialise_with_metrics


def compute_daily_feed_metrics(import_log: DataFrame) -> DataFrame:
    """Count CSV files by outcome and sum the records read, per feed and UTC day with files.

    ``silent_days`` is the number of days without a file since the feed's previous one, and is null on its
    first day. On its last day, ``silent_since`` is the number of days until the latest day of any feed,
    which exposes stalled feeds. The window runs over one row per day, regardless of a feed's file count.
    """
    daily_counts = summarise(
        import_log,
        by=[
            f"{staging_table_name('file_path')} AS table_name",
            f"{utc_date('modified_at')} AS day",
        ],
        **{
            outcome: f"count_if(outcome = '{outcome}')"
            for outcome in ("imported", "empty", "failed")
        },
        records_read="sum(records_read)",
    ).filter("imported + empty + failed > 0")
    daily_counts, metrics = materialise_with_metrics(
        daily_counts, latest="unix_date(max(day))"
    )
    feed_window = "OVER (PARTITION BY table_name ORDER BY day)"
    return daily_counts.selectExpr(
        "*",
        f"datediff(day, lag(day) {feed_window}) - 1 AS silent_days",
        f"IF(lead(day) {feed_window} IS NULL, {metrics.get('latest') or 0} - unix_date(day), NULL) AS silent_since",
    )


def find_unresolved_failures(import_log: DataFrame) -> DataFrame:
    """Return the paths whose latest version failed and must be resent by the supplier.

    Versions are ordered by ``modified_at``, then ``drop_id``. If ``ever_imported`` is true, staging
    contains rows from an older version; otherwise it has no rows for the file.
    """
    path_stats = summarise(
        import_log,
        by="file_path",
        newest="max(struct(modified_at, drop_id, outcome, message)) FILTER (WHERE outcome != 'ignored')",
        failures="count_if(outcome = 'failed')",
        ever_imported="bool_or(outcome = 'imported')",
    )
    failed_paths = path_stats.filter("newest.outcome = 'failed'")
    return failed_paths.select(
        "file_path", "newest.drop_id", "newest.message", "failures", "ever_imported"
    )
