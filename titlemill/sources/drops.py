"""Parse drops: landed files represented as rows, with their full text in one column.

Each drop is validated and split within a single task, in isolation from other drops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from titlemill.functions.csv_text import (
    csv_fields,
    csv_records,
    ends_inside_quotes,
    has_more_fields_than,
)
from titlemill.functions.headers import COUNT_HEADER, TITLE_HEADER, column_roles
from titlemill.functions.text import clean_title, clean_related_list, parse_count
from titlemill.operators.tuning import with_pushdown_barrier

# Above this size, a drop's records are repartitioned across tasks instead of processed within one row.
LONG_DROP_BYTES = 8 * 2**20

IS_TOP_LEVEL_FILE = "NOT is_directory AND NOT contains(file_path, '/')"
IS_CSV_DROP = f"{IS_TOP_LEVEL_FILE} AND endswith(file_path, '.csv')"

NOT_TEXT = "the file cannot be read as text"
NO_HEADER = "there is no header"
OPEN_QUOTE = "the text ends inside quotes"
TOO_MANY_FIELDS = "a record has more fields than the header"
NO_TITLE, NO_COUNT = (
    f"there is no {name} column" for name in (TITLE_HEADER, COUNT_HEADER)
)
MISSING_COLUMN_ERROR = f"CASE WHEN title_at IS NULL THEN '{NO_TITLE}' WHEN count_at IS NULL THEN '{NO_COUNT}' END"
# Matches the log rows of well-formed CSV files. A missing column is logged only if there is no other error.
WAS_WELL_FORMED = (
    f"outcome IN ('imported', 'empty') OR message IN ('{NO_TITLE}', '{NO_COUNT}')"
)
# Expressions that extract a record's cleaned values from its ``fields``, using the file's column mapping.
TITLE_CELL = "get(fields, title_at)"
RECORD_TITLE_EXPR = f"{clean_title(TITLE_CELL)} AS title"
RECORD_COUNT_EXPR = f"{parse_count('get(fields, count_at)')} AS pdl_count"
RECORD_RELATED_EXPR = f"{clean_related_list('fields', 'in_list')} AS related"
CLEANED_COLUMN_EXPRS = (RECORD_TITLE_EXPR, RECORD_COUNT_EXPR, RECORD_RELATED_EXPR)

_PARSE_ERROR_EXPR = f"""
    CASE
        WHEN records IS NULL THEN '{NOT_TEXT}'
        WHEN header IS NULL THEN '{NO_HEADER}'
        WHEN {ends_inside_quotes("element_at(records, -1)")} THEN '{OPEN_QUOTE}'
        WHEN exists(records, record -> {has_more_fields_than("record", "size(header)")}) THEN '{TOO_MANY_FIELDS}'
    END AS fault
"""
_ERROR_MESSAGE_EXPR = f"IF({IS_CSV_DROP}, coalesce(fault, IF(data_records > 0, {MISSING_COLUMN_ERROR}, NULL)), NULL) AS message"
_OUTCOME_EXPR = f"""
    CASE
        WHEN NOT ({IS_CSV_DROP}) THEN 'ignored'
        WHEN message IS NOT NULL THEN 'failed'
        WHEN data_records = 0 THEN 'empty'
        ELSE 'imported'
    END AS outcome
"""


def split_drops_into_records(drops: DataFrame) -> DataFrame:
    """Add ``records`` (the raw text of each CSV record) and ``header`` (the fields of the first record)."""
    split_df = drops.selectExpr(
        "*", f"IF({IS_CSV_DROP}, {csv_records('file_text')}, NULL) AS records"
    )
    return split_df.selectExpr("*", f"{csv_fields('get(records, 0)')} AS header")


def inspect_drops(drops: DataFrame) -> DataFrame:
    """Apply ``split_drops_into_records`` and add file-level validation results, without cleaning any fields.

    * ``data_records``, ``title_at``, ``count_at``, ``in_list``: the record count and column mapping.
    * ``outcome``: ``ignored``, ``failed``, ``empty`` or ``imported``; ``message``: the failure reason.
    * ``records_read``: the number of data records if the drop is imported, otherwise 0.
    """
    validated_df = split_drops_into_records(drops).selectExpr(
        "*",
        _PARSE_ERROR_EXPR,
        "size(records) - 1 AS data_records",
        *column_roles("header"),
    )
    records_read_expr = "IF(outcome = 'imported', data_records, 0) AS records_read"
    return validated_df.selectExpr(
        "* EXCEPT (fault)", _ERROR_MESSAGE_EXPR, _OUTCOME_EXPR, records_read_expr
    )


def filter_well_formed_drops(drops: DataFrame) -> DataFrame:
    """Split CSV drops into records and keep the drops with a header, closed quotes and no extra fields."""
    validated_df = with_pushdown_barrier(
        split_drops_into_records(drops.filter(IS_CSV_DROP)),
        _PARSE_ERROR_EXPR,
        "size(records) - 1 AS data_records",
    )
    return validated_df.filter("fault IS NULL")


def repartition_large_drop_records(
    drops: DataFrame, extract_records: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``extract_records`` and repartition the records of large drops by ``drop_id`` and ``record_no``.

    Other drops are not shuffled. Large drops are identified by ``size_bytes``, so their scan can use
    column statistics to skip most of the table. An inaccurate size does not change the output rows.
    If a batch input has no large drops, their branch is omitted from the plan.
    """
    is_large = f"size_bytes > {LONG_DROP_BYTES}"
    if not drops.isStreaming and drops.filter(is_large).isEmpty():
        return extract_records(drops)
    repartitioned_df = extract_records(drops.filter(is_large)).repartition(
        "drop_id", "record_no"
    )
    return extract_records(drops.filter(f"({is_large}) IS NOT TRUE")).union(
        repartitioned_df
    )


def well_formed_records(drops: DataFrame) -> DataFrame:
    """Explode well-formed drops into one row per raw ``record``, with its ``record_no`` (0 for the header)."""
    valid_drops = filter_well_formed_drops(drops).selectExpr(
        "*", "size(header) AS header_fields"
    )
    metadata_columns = ("drop_id", "file_path", "data_records", "header_fields")
    return valid_drops.selectExpr(
        *metadata_columns, "posexplode_outer(records) AS (record_no, record)"
    )
