"""Shared preprocessing of delivered lines (``title_rows``) for the cleaning jobs."""

from pyspark.sql import DataFrame

from titlemill.functions.text import clean_related_list
from titlemill.operators.merge import ColumnRoles, clean_lines
from titlemill.sources.datasets import LINE_KEY, LIST_CELLS

TITLE_FILE_ROLES = ColumnRoles(
    title="title", count="pdl_count", lists=LIST_CELLS, order=LINE_KEY
)

# Array of a raw row's cleaned list cells in column order, excluding missing values.
RELATED_CELLS = clean_related_list(f"array({', '.join(LIST_CELLS)})")


def clean_title_rows(title_rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each row's key, clean ``title``, valid ``pdl_count`` and ``related`` list, keeping duplicates."""
    return clean_lines(title_rows, TITLE_FILE_ROLES, keep=[*LINE_KEY, *extra_columns])


def deduplicate_lines(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate lines. Duplicates are identical, so only the key and ``columns`` are selected and shuffled."""
    return df.selectExpr(*LINE_KEY, *columns).distinct()


def combine_list_cells(title_rows: DataFrame) -> DataFrame:
    """Combine each distinct line's ten list cells into a single ``top_related_titles`` array."""
    return deduplicate_lines(title_rows, f"{RELATED_CELLS} AS top_related_titles")
