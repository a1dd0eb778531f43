"""Profile delivered files: column names, inferred types and schema drift."""

from pyspark.sql import DataFrame

from titlemill.functions.csv_text import csv_fields
from titlemill.functions.headers import (
    LIST_COLUMN_MARKER,
    is_list_column,
    normalise_header,
    staging_table_name,
    standardise_column_name,
)
from titlemill.functions.text import is_present
from titlemill.operators.grouping import summarise
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.sources.drops import (
    repartition_large_drop_records,
    filter_well_formed_drops,
    well_formed_records,
)
from titlemill.storage.workspace import materialise

_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# A column with missing values cannot be INT or BOOLEAN: data frames represent them as floating-point NaN.
COLUMN_TYPE = """
    CASE
        WHEN count_if(cell_type = 'INT') = data_records THEN 'INT'
        WHEN count_if(cell_type IN ('INT', 'FLOAT')) = count(cell_type) THEN 'FLOAT'
        WHEN count_if(cell_type = 'BOOLEAN') = data_records THEN 'BOOLEAN'
        ELSE 'TEXT'
    END
"""
_COLUMN_CHANGES = """
    inline(concat(
        transform(array_except(names, baseline), name -> struct(name, 'added')),
        transform(array_except(baseline, names), name -> struct(name, 'missing'))
    )) AS (column_name, change)
"""


def cell_type(cell: str) -> str:
    """Return a SQL expression for the narrowest type of a cell, or null if the value is missing."""
    # Numbers start with a character that sorts before ':', so most text skips the regex match.
    return f"""
        CASE
            WHEN NOT {is_present(cell)} THEN NULL
            WHEN {cell} < ':' AND {cell} RLIKE r'{_INTEGER_PATTERN}' THEN 'INT'
            WHEN {cell} < ':' AND {cell} RLIKE r'{_DECIMAL_PATTERN}' THEN 'FLOAT'
            WHEN octet_length({cell}) <= 5 AND lower({cell}) IN ('true', 'false') THEN 'BOOLEAN'
            ELSE 'TEXT'
        END"""


def header_names(drops: DataFrame) -> DataFrame:
    """Return the standardised name and list column flag for each header field of each well-formed drop.

    The k-th duplicate of a name gets a ``.k`` suffix before it is standardised.
    """
    fields = filter_well_formed_drops(drops).selectExpr(
        "drop_id", "posexplode_outer(header) AS (column_no, raw_name)"
    )
    numbered_fields = fields.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY drop_id, raw_name ORDER BY column_no) - 1 AS k",
    )
    disambiguated_fields = numbered_fields.selectExpr(
        "*", "IF(k = 0 OR raw_name = '', raw_name, concat(raw_name, '.', k)) AS name"
    )
    return disambiguated_fields.selectExpr(
        *fields.columns,
        f"{standardise_column_name('name', 'column_no')} AS column_name",
        f"contains(column_name, '{LIST_COLUMN_MARKER}') AS is_list",
    )


def column_types(drops: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each column of each well-formed drop with data."""
    # Keep header fields as cells with a null type so that columns with no data cells still produce a row.
    records = repartition_large_drop_records(drops, well_formed_records).filter(
        "data_records > 0"
    )
    cells = records.selectExpr(
        "* EXCEPT (record)", f"posexplode({csv_fields('record')}) AS (column_no, cell)"
    )
    return summarise(
        cells.selectExpr(
            "*", f"IF(record_no = 0, NULL, {cell_type('cell')}) AS cell_type"
        ),
        by=["drop_id", "column_no", "data_records"],
        column_type=COLUMN_TYPE,
        missing_cells="data_records - count(cell_type)",
    ).drop("data_records")


def detect_schema_drift(drops: DataFrame) -> DataFrame:
    """Return each drop's ``added`` and ``missing`` non-list columns, relative to its table's first drop."""
    non_list_columns = f"filter(header, name -> NOT {is_list_column('name')})"
    schemas = materialise(
        filter_well_formed_drops(drops)
        .filter("data_records > 0")
        .selectExpr(
            "drop_id",
            f"{staging_table_name('file_path')} AS table_name",
            f"transform({non_list_columns}, name -> {normalise_header('name')}) AS names",
        )
    )
    baselines = summarise(
        schemas,
        by="table_name",
        baseline_drop_id="min(drop_id)",
        baseline="min_by(names, drop_id)",
    )
    with_baseline = join_skewed_aggregate(schemas, baselines, "table_name")
    return with_baseline.selectExpr(
        "drop_id", "table_name", "baseline_drop_id", _COLUMN_CHANGES
    )
