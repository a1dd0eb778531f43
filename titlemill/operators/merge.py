"""Clean the rows of a flat table and merge those that have the same title."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from titlemill.functions.quoting import sql_name
from titlemill.functions.text import clean_title, clean_related_list, parse_count
from titlemill.operators.grouping import first_value, summarise


@dataclass(frozen=True)
class ColumnRoles:
    """Names of the title, count, related-title and ordering columns of a flat table."""

    title: str
    count: str
    lists: Sequence[str]
    order: Sequence[str]

    def check(self, rows: DataFrame) -> None:
        """Raise ``ValueError`` listing any required columns missing from ``rows``."""
        required = {
            "title": [self.title],
            "count": [self.count],
            "list": self.lists,
            "order": self.order,
        }
        available = rows.columns
        missing = [
            f"{role} column {name!r}"
            for role, names in required.items()
            for name in names
            if name not in available
        ]
        if missing:
            raise ValueError(
                f"The table has no {', no '.join(missing)}. Its columns are {available}."
            )


def clean_lines(
    rows: DataFrame, roles: ColumnRoles, keep: Sequence[str] = ()
) -> DataFrame:
    """Normalise raw rows to ``position``, ``title``, ``pdl_count`` and the ``related`` array.

    This is the input schema of ``merge_titles``. The expressions in ``keep`` are passed through.
    """

    def cast_to_string(name: str) -> str:
        return f"string({sql_name(name)})"

    roles.check(rows)
    related_expr = (
        f"CAST(array({', '.join(map(cast_to_string, roles.lists))}) AS array<string>)"
    )
    return rows.selectExpr(
        *keep,
        f"struct({', '.join(map(sql_name, roles.order))}) AS position",
        f"{clean_title(cast_to_string(roles.title))} AS title",
        f"{parse_count(cast_to_string(roles.count))} AS pdl_count",
        f"{clean_related_list(related_expr)} AS related",
    )


def merge_titles(
    rows: DataFrame,
    /,
    within: Sequence[str] = (),
    order: str = "position",
    **extra_aggs: str,
) -> DataFrame:
    """Return one row per title with its first count, number of ``lines`` and sorted, distinct related titles.

    Arrays are exploded first, so a task holds each related title once per group, however many
    lines repeat it. As a result, ``extra_aggs`` see each line once per array element.
    """
    aggregates = {
        "pdl_count": first_value("pdl_count", order),
        "lines": "count_if(coalesce(cell_no, 0) = 0)",
        "top_related_titles": "sort_array(collect_set(related_title))",
    }
    exploded = rows.selectExpr(
        "*", "posexplode_outer(related) AS (cell_no, related_title)"
    )
    return summarise(exploded, by=[*within, "title"], **aggregates | extra_aggs)


def merge_feed(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Clean an entire flat table and merge its rows by title, using the given column roles."""
    return merge_titles(clean_lines(rows, roles)).toDF(
        "title", "first_count", "source_rows", "related"
    )
