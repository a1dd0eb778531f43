"""Key and not-null constraints. Parquet does not enforce them, so loads validate before publishing.

Each check returns a single ``violations`` column whose sum is the number of rows that violate the constraint.
All checks pre-aggregate before any shuffle.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from titlemill.functions.quoting import sql_text
from titlemill.operators.grouping import summarise


class ConstraintError(ValueError):
    """Raised when rows violate table constraints. ``violations`` holds the count per constraint."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        super().__init__(
            "; ".join(f"{rule}: {n} violations" for rule, n in violations.items())
        )


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Check for rows with a null in a required column."""
    return df.filter(" OR ".join(f"{column} IS NULL" for column in columns)).selectExpr(
        "1L AS violations"
    )


def check_unique_key(df: DataFrame, *key_columns: str) -> DataFrame:
    """Check for rows with a duplicate key."""
    return summarise(df, by=key_columns, violations="count(*) - 1").select("violations")


def check_unique_ids(df: DataFrame, column: str) -> DataFrame:
    """Check sequential ids like ``check_unique_key``, but shuffle each block of 64 ids as a single bitmap row."""
    distinct_count = (
        f"coalesce(bit_count(bit_or(shiftleft(1L, int({column} & 63)))), 0)"
    )
    blocks_df = summarise(
        df,
        by=f"shiftright({column}, 6)",
        violations=f"count({column}) - {distinct_count}",
    )
    return blocks_df.select("violations")


def check_foreign_key(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Check for child rows with no matching parent key."""
    return find_orphans(
        summarise(child_df, by=key, violations="count(*)"), parent_df, key
    ).select("violations")


def find_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the child rows with no matching parent key."""
    return child_df.join(parent_df, key, "left_anti").select(*child_df.columns)


def enforce_constraints(checks: Mapping[str, DataFrame]) -> None:
    """Run the named checks as a single query and raise ``ConstraintError`` if any finds a violation."""
    labelled_checks = (
        check_df.selectExpr(f"{sql_text(rule)} AS rule", "violations")
        for rule, check_df in checks.items()
    )
    violations_df = reduce(DataFrame.union, labelled_checks).filter("violations > 0")
    if violation_counts := summarise(
        violations_df, by="rule", violations="sum(violations)"
    ).collect():
        raise ConstraintError(dict(sorted(violation_counts)))
