"""Reports on truncated, duplicate and stale files in the landing folder."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.functions.times import to_micros, micros_between, micros_to_units
from titlemill.operators.grouping import summarise
from titlemill.operators.skew import (
    join_skewed_aggregate,
    with_next_value,
    with_order_block,
)
from titlemill.sources.datasets import FILE_VERSION
from titlemill.sources.drops import IS_CSV_DROP
from titlemill.storage.tables import Table, TableSet
from titlemill.storage.workspace import materialise

AGE_LIMIT = timedelta(hours=24)

STALE_FILES = Table(
    "stale_files",
    {
        "file_path": "string",
        "drop_id": "bigint",
        "age_hours": "bigint",
        "attempted": "boolean",
    },
)


def find_truncated_drops(drops: DataFrame) -> DataFrame:
    """Return the CSV drops whose text is a proper prefix of the next drop at the same path.

    These files were picked up while still being copied. Drops are ordered using only their
    timestamps and sizes; contents are compared only when the next drop is larger.
    """
    csv_drops = drops.filter(IS_CSV_DROP)
    readable_drops = with_order_block(csv_drops, "unix_micros(landed_at)").filter(
        "file_text IS NOT NULL"
    )
    sizes = readable_drops.selectExpr(
        "drop_id", "file_path", "landed_at", "block", "octet_length(file_text) AS bytes"
    )
    sizes_with_next = with_next_value(
        sizes, "file_path", ["landed_at", "drop_id"], "struct(drop_id, bytes)"
    )
    candidate_pairs = sizes_with_next.filter("next.bytes > bytes").selectExpr(
        "drop_id",
        "file_path",
        "next.drop_id AS next_drop_id",
        "bigint(next.bytes - bytes) AS missing_bytes",
    )
    exploded_pairs = candidate_pairs.selectExpr(
        "*", "explode(array(drop_id, next_drop_id)) AS text_id"
    )
    pair_texts = exploded_pairs.join(
        csv_drops.selectExpr("drop_id AS text_id", "file_text"), "text_id"
    )
    prefix_checks = summarise(
        pair_texts,
        by=candidate_pairs.columns,
        is_prefix="startswith(max_by(file_text, text_id != drop_id), max_by(file_text, text_id = drop_id))",
    )
    return prefix_checks.filter("is_prefix").drop("is_prefix")


def find_duplicate_drops(drops: DataFrame) -> DataFrame:
    """Return the CSV drops that duplicate earlier content at any path, with the ID of its first drop.

    Importing them only adds duplicate staging rows. The SHA-256 digest is shuffled instead of the text.
    """
    non_empty_drops = drops.filter(f"{IS_CSV_DROP} AND file_text != ''")
    digests = materialise(
        non_empty_drops.selectExpr(
            "drop_id", "file_path", "unhex(sha2(file_text, 256)) AS digest"
        )
    )
    first_drops = summarise(
        digests,
        by="digest",
        first_drop_id="min(drop_id)",
        first_path="min_by(file_path, drop_id)",
        copies="count(*)",
    )
    duplicates = join_skewed_aggregate(
        digests, first_drops.filter("copies > 1"), "digest"
    ).filter("drop_id != first_drop_id")
    return duplicates.selectExpr(
        "drop_id", "file_path", "first_drop_id", "file_path = first_path AS same_path"
    )


def find_stale_files(
    drops: DataFrame,
    attempts: DataFrame,
    max_age: timedelta = AGE_LIMIT,
    now: datetime | None = None,
) -> DataFrame:
    """Return the files whose latest drop has no finished attempt and was modified more than ``max_age`` ago.

    If ``now`` is omitted, ages are relative to the latest arrival time, so reports on historical data
    are reproducible.
    """
    latest_drops = summarise(
        drops.filter("NOT is_directory"),
        by="file_path",
        latest="max(struct(landed_at, drop_id, modified_at, size_bytes))",
    )
    reference_time = F.lit(now) if now else drops.selectExpr("max(landed_at)").scalar()
    age_expr = micros_between("modified_at", "now")
    old_files = latest_drops.select(
        "file_path", "latest.*", reference_time.alias("now")
    ).filter(f"{age_expr} > {to_micros(max_age)}")
    attempt_status = summarise(
        attempts, by=FILE_VERSION, finished="bool_or(attempt_state = 'finished')"
    )
    stale_files = old_files.join(attempt_status, list(FILE_VERSION), "left").filter(
        "finished IS NOT TRUE"
    )
    return stale_files.selectExpr(
        "file_path",
        "drop_id",
        f"{micros_to_units(age_expr, timedelta(hours=1))} AS age_hours",
        "finished IS NOT NULL AS attempted",
    )


def report_stale_files(
    drops: DataFrame,
    attempts: DataFrame,
    reports: TableSet,
    max_age: timedelta = AGE_LIMIT,
    now: datetime | None = None,
) -> DataFrame:
    """Publish the result of ``find_stale_files`` for an alerting job. Does not send alerts or delete files."""
    return reports.replace(
        {STALE_FILES: find_stale_files(drops, attempts, max_age, now)}
    ).read(STALE_FILES)
