"""Run the export and migration jobs against a directory of tables. Exports go to the shared workspace."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.plans.exports import formats
from titlemill.sources.datasets import STAGED_TEXT, STAGED_TITLES, read_table
from titlemill.storage.workspace import generate_temp_path


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staged rows as JSON Lines for external systems, including null fields.

    Returns every staged row read back from the export, with its raw line as ``json_text``.
    """
    folder = generate_temp_path(spark, "json_export")
    formats.write_json_lines(read_table(spark, data_dir, STAGED_TITLES), folder)
    return formats.read_json_lines(spark, folder, STAGED_TITLES)


def export_array_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staged rows for legacy systems that expect arrays as text, such as ``{a,"b c"}``.

    Returns the ``array_text`` of every staged row, read back from the export.
    """
    folder = generate_temp_path(spark, "text_export")
    formats.write_text_dump(read_table(spark, data_dir, STAGED_TITLES), folder)
    exported = formats.read_text_dump(spark, folder)
    return exported.selectExpr("load_id", "title", "top_related_titles AS array_text")


def parse_array_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the arrays in the staging dump, and flag those that the legacy load parsed incorrectly.

    Returns one row per distinct title and array text, with its ``status``, the parsed ``related`` array
    and ``split_differs``.
    """
    return formats.parse_dump_lists(read_table(spark, data_dir, STAGED_TEXT))
