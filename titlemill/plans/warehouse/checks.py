"""Pre-load and post-load data integrity reports."""

from functools import reduce

from pyspark.sql import DataFrame

from titlemill.functions.quoting import sql_text
from titlemill.operators.grouping import summarise
from titlemill.plans.warehouse.model import child_violations, parent_violations


def find_key_conflicts(staged: DataFrame, job_titles: DataFrame) -> DataFrame:
    """Find primary key conflicts: staged titles that are duplicated or already in the warehouse."""
    existing = job_titles.selectExpr("job_title", "pdl_count", "NULL")
    return summarise(
        staged.select("title", "pdl_count", "load_id").union(existing),
        by="title",
        staged_rows="count(load_id)",
        first_load_id="min(load_id)",
        last_load_id="max(load_id)",
        in_warehouse="bool_or(load_id IS NULL)",
        distinct_counts="count(DISTINCT pdl_count)",
    ).filter("staged_rows + int(in_warehouse) > 1")


def count_rule_violations(
    job_titles: DataFrame, related_titles: DataFrame
) -> DataFrame:
    """Count the rows that violate each constraint on the parent and child tables."""
    checks = parent_violations(job_titles) | child_violations(
        related_titles, job_titles
    )
    total_expr = "coalesce(sum(violations), 0) AS violations"
    counts = (
        violations.selectExpr(f"{sql_text(rule)} AS rule", total_expr)
        for rule, violations in checks.items()
    )
    return reduce(DataFrame.union, counts)
