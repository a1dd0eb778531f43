"""Export staged rows to external systems, and migrate arrays that legacy systems serialised as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.functions.array_text import (
    from_array_text,
    split_at_commas,
    to_array_text,
)
from titlemill.sources.datasets import STAGED_TEXT
from titlemill.storage import files
from titlemill.storage.tables import Table

TEXT_EXPORT = Table("text_export", {"load_id": "bigint", **STAGED_TEXT.columns})


def write_json_lines(rows: DataFrame, folder: str) -> None:
    """Write one JSON object per row to a new folder, including null fields."""
    rows.write.json(folder, ignoreNullFields=False)


def read_json_lines(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an export with the table's schema, keeping each raw line as ``json_text``. Fails on malformed lines."""
    lines = spark.read.text(files.escape_glob(folder)).toDF("json_text")
    parsed = F.from_json("json_text", table.ddl, {"mode": "FAILFAST"})
    return lines.withColumn("row", parsed).select("row.*", "json_text")


def write_text_dump(staged: DataFrame, folder: str) -> None:
    """Write staged rows to a new folder in the legacy all-text schema, with arrays serialised as text."""
    serialised = staged.withColumn(
        "top_related_titles", F.expr(to_array_text("top_related_titles"))
    )
    TEXT_EXPORT.conform(serialised).write.parquet(folder)


def read_text_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dump written by ``write_text_dump``."""
    return spark.read.schema(TEXT_EXPORT.ddl).parquet(files.escape_glob(folder))


def parse_dump_lists(dump: DataFrame) -> DataFrame:
    """Return each distinct title and array text in a dump, with the parsed array.

    ``status`` is ``ok``, ``null`` or ``broken``. ``split_differs`` flags arrays that a naive split on
    commas would corrupt.
    """
    array_texts = dump.selectExpr(
        "title", "top_related_titles AS array_text"
    ).distinct()
    return array_texts.selectExpr(
        "*", f"{from_array_text('array_text')} AS related"
    ).selectExpr(
        "title",
        "array_text",
        "CASE WHEN array_text IS NULL THEN 'null' WHEN related IS NULL THEN 'broken' ELSE 'ok' END AS status",
        "related",
        f"related != {split_at_commas('array_text')} AS split_differs",
    )
