"""Derive staging table names from file names, and column roles from headers."""

from titlemill.functions.text import normalise_text, trim_white_space

TITLE_HEADER = "title"
COUNT_HEADER = "pdl_count"
# Suppliers spread one list across multiple columns and name only the first.
LIST_HEADER = "top related titles"
# Prefix that DataFrame libraries add to the index of an unnamed column.
UNNAMED_PREFIX = "Unnamed"
LIST_COLUMN_MARKER = "column_"

ROLE_COLUMNS = ("title_at", "count_at", "in_list")


def normalise_header(name: str) -> str:
    """Trim and lowercase a header field, replacing each space with ``_``."""
    return f"replace({normalise_text(name)}, ' ', '_')"


def is_untitled(name: str) -> str:
    """Check whether a raw header field is empty, ``LIST_HEADER`` or an unnamed-column placeholder."""
    return (
        f"({name} IN ('', '{LIST_HEADER}') OR startswith({name}, '{UNNAMED_PREFIX}'))"
    )


def is_list_column(name: str) -> str:
    """Check whether a raw header field marks a list column: untitled, or named like ``Column D``."""
    return f"({is_untitled(name)} OR contains({normalise_header(name)}, '{LIST_COLUMN_MARKER}'))"


def standardise_column_name(name: str, position: str) -> str:
    """Return ``column_<position>`` for an untitled column, otherwise the normalised name."""
    return f"IF({is_untitled(name)}, concat('{LIST_COLUMN_MARKER}', {position}), {normalise_header(name)})"


def column_roles(header: str) -> list[str]:
    """Build the expressions that derive ``ROLE_COLUMNS`` from a header.

    ``title_at`` and ``count_at`` are zero-based indexes, or null if the column is missing.
    ``in_list`` is a boolean mask of the list columns.
    """
    names = f"transform({header}, name -> {normalise_header('name')})"
    return [
        f"int(nullifzero(array_position({names}, '{TITLE_HEADER}'))) - 1 AS title_at",
        f"int(nullifzero(array_position({names}, '{COUNT_HEADER}'))) - 1 AS count_at",
        f"transform({header}, name -> {is_list_column('name')}) AS in_list",
    ]


def staging_table_name(file_path: str) -> str:
    """Return the staging table name: the file name up to the first dot, trimmed, with ``_`` for spaces."""
    stem = f"substring_index(substring_index({file_path}, '/', -1), '.', 1)"
    return f"replace({trim_white_space(stem)}, ' ', '_')"
