"""Stream a watcher's attempt log and flag imports that never ended or took too long."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from titlemill.functions.times import to_micros, micros_between, micros_to_units
from titlemill.operators.grouping import summarise
from titlemill.storage.tables import Change, Table, TableSet
from titlemill.streaming.runner import start_job

SLOW_ATTEMPT_THRESHOLD = timedelta(seconds=600)

FLAGGED_ATTEMPTS = Table(
    "flagged_attempts",
    {
        "attempt_id": "bigint",
        "file_path": "string",
        "status": "string",
        "seconds": "bigint",
    },
)


def compute_attempt_status(
    attempts: DataFrame, slow_threshold: timedelta = SLOW_ATTEMPT_THRESHOLD
) -> DataFrame:
    """Return each attempt's duration in ``seconds`` and its ``status``: ``no_end``, ``slow``, or null if neither.

    Start and end events are matched in the aggregation state, regardless of arrival order or delay.
    """
    attempt_times = summarise(
        attempts,
        by="attempt_id",
        file_path="min(file_path) FILTER (WHERE attempt_state = 'started')",
        started="min(logged_at) FILTER (WHERE attempt_state = 'started')",
        ended="min(logged_at) FILTER (WHERE attempt_state IN ('finished', 'failed'))",
    )
    elapsed_micros = micros_between("started", "ended")
    status = f"""
        CASE
            WHEN started IS NOT NULL AND ended IS NULL THEN 'no_end'
            WHEN {elapsed_micros} > {to_micros(slow_threshold)} THEN 'slow'
        END AS status
    """
    elapsed_seconds = micros_to_units(elapsed_micros, timedelta(seconds=1))
    return attempt_times.selectExpr(
        "attempt_id", "file_path", status, f"{elapsed_seconds} AS seconds"
    )


def flag_slow_or_unfinished_attempts(
    attempts: DataFrame,
    tables: TableSet,
    interval: timedelta | None = None,
    slow_threshold: timedelta = SLOW_ATTEMPT_THRESHOLD,
) -> StreamingQuery:
    """Maintain ``FLAGGED_ATTEMPTS``. An attempt is removed if a later event shows that it ended in time."""

    def update_flagged_attempts(batch: DataFrame, txn: Change) -> None:
        existing = txn.read(FLAGGED_ATTEMPTS).selectExpr(
            "attempt_id", "struct(*) AS before"
        )
        joined = batch.selectExpr("attempt_id", "struct(*) AS after").join(
            existing, "attempt_id", "full"
        )
        latest = joined.selectExpr("coalesce(after, before) AS latest").select(
            "latest.*"
        )
        txn.write(replace={FLAGGED_ATTEMPTS: latest.filter("status IS NOT NULL")})

    return start_job(
        FLAGGED_ATTEMPTS.name,
        compute_attempt_status(attempts, slow_threshold),
        tables,
        update_flagged_attempts,
        interval,
    )
