"""Data quality reports on delivered lines: cleaning results, completeness and duplicates."""

from pyspark.sql import DataFrame

from titlemill.functions.identity import format_uuid, row_hash
from titlemill.functions.text import (
    NO_DATA,
    clean_title,
    is_blank,
    is_present,
    normalise_text,
    title_key,
)
from titlemill.operators.grouping import summarise
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.plans.cleaning.lines import deduplicate_lines
from titlemill.sources.datasets import LINE_KEY, TEXT_CELLS

_CELL_CLASSES = ("null_cells", "marker_cells", "blank_cells", "filled_cells")


def map_raw_to_clean_titles(title_rows: DataFrame) -> DataFrame:
    """Return each distinct raw title with its clean form and line count. Each is cleaned only once."""
    raw_titles = summarise(
        deduplicate_lines(title_rows, "title"),
        by="title AS raw_title",
        lines="count(*)",
    )
    return raw_titles.selectExpr(
        "raw_title", f"{clean_title('raw_title')} AS title", "lines"
    )


def find_title_collisions(title_rows: DataFrame) -> DataFrame:
    """Return clean titles that multiple spellings map to, such as ``c`` for ``c++`` and ``c#``."""
    normalised = deduplicate_lines(
        title_rows.filter(is_present("title")), f"{normalise_text('title')} AS spelling"
    )
    return summarise(
        normalised.groupBy("spelling").count(),
        by=f"coalesce({title_key('spelling')}, '{NO_DATA}') AS title",
        spellings="count(*)",
        lines="sum(count)",
        top_spelling="min(struct(-count, spelling)).spelling",
        top_lines="max(count)",
    ).filter("spellings > 1")


def profile_cells(title_rows: DataFrame) -> DataFrame:
    """Count the null, missing-value marker, blank and filled cells in each text column."""

    def classify_cell(column: str) -> str:
        return f"IF({is_present(column)}, IF({is_blank(column)}, 2, 3), IF({column} IS NULL, 0, 1))"

    def build_counts_struct(i: int, name: str) -> str:
        sums = (
            f"coalesce(sum(count) FILTER (WHERE shiftright(pattern, {2 * i}) % 4 = {class_id}), 0) AS {label}"
            for class_id, label in enumerate(_CELL_CLASSES)
        )
        return f"struct('{name}' AS column_name, {', '.join(sums)})"

    # Encode each cell as two bits before deduplicating, so no text is shuffled.
    pattern = " + ".join(
        f"shiftleft({classify_cell(name)}, {2 * i})"
        for i, name in enumerate(TEXT_CELLS)
    )
    pattern_counts = (
        deduplicate_lines(title_rows, f"{pattern} AS pattern")
        .groupBy("pattern")
        .count()
    )
    column_structs = ", ".join(
        build_counts_struct(i, name) for i, name in enumerate(TEXT_CELLS)
    )
    return pattern_counts.selectExpr(f"array({column_structs}) AS columns").selectExpr(
        "inline(columns)"
    )


def hash_lines(title_rows: DataFrame) -> DataFrame:
    """Return each line's content hash, the number of lines sharing it, and a first-occurrence flag."""
    values = ", ".join(f"IF({is_present(name)}, {name}, NULL)" for name in TEXT_CELLS)
    lines = deduplicate_lines(title_rows, f"{row_hash(f'array({values})')} AS digest")
    digest_counts = summarise(
        lines,
        by="digest",
        copies="count(*)",
        first_line="min(struct(file_id, line_no))",
    )
    return join_skewed_aggregate(
        lines, digest_counts.filter("copies > 1"), "digest", "left"
    ).selectExpr(
        *LINE_KEY,
        f"{format_uuid('digest')} AS row_id",
        "coalesce(copies, 1) AS copies",
        "coalesce(first_line = struct(file_id, line_no), true) AS is_first",
    )
