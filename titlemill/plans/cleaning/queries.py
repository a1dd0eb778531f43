"""Entry points that run the cleaning jobs against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.operators.merge import ColumnRoles, merge_feed
from titlemill.operators.tuning import repartition_small_scan
from titlemill.plans.cleaning import deliveries, lines, pairs, quality, sketches
from titlemill.sources.datasets import read_lines, table_path
from titlemill.storage import files
from titlemill.storage.tables import TableSet

PART_ROLES = ColumnRoles(
    title="p_name", count="p_size", lists=["p_type", "p_brand"], order=["p_partkey"]
)


def stage_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage lines that are already cut into cells, merging repeated titles within each delivery.

    One row per file and clean title, with the first valid count, if any, and the sorted, distinct
    related titles.
    """
    staged = deliveries.stage_deliveries(
        read_lines(spark, data_dir), TableSet.scratch(spark)
    )
    return staged.read(deliveries.MERGED_TITLES)


def missing_count_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the titles that have a count and quarantine the rest, since the warehouse requires one.

    Returns one row per file and quarantined title. ``reason`` distinguishes absent counts (``missing``)
    from unparseable ones (``invalid``).
    """
    staged = deliveries.stage_counted_titles(
        read_lines(spark, data_dir), TableSet.scratch(spark)
    )
    return staged.read(deliveries.UNCOUNTED_TITLES)


def count_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting counts that the merge discards, for follow-up with suppliers.

    Returns one row per file and title with conflicting counts: the retained count, the range and the
    number of distinct counts.
    """
    return deliveries.find_count_conflicts(read_lines(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's row counts across the import steps to detect data loss.

    Returns one row per file: rows received, distinct lines, titles, and the parent and child rows they
    would produce.
    """
    return deliveries.reconcile_row_counts(read_lines(spark, data_dir))


def merge_other_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and merge a feed with a different schema, the parts catalogue, by mapping columns to roles.

    Returns one row per clean name, with its first size, its row count, and its types and brands as
    ``related``.
    """
    parts = spark.read.parquet(files.escape_glob(table_path(data_dir, "part")))
    return merge_feed(repartition_small_scan(parts, *PART_ROLES.order), PART_ROLES)


def fold_related_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the array that the supplier flattened into ten columns.

    Returns one row per line. The array preserves order and duplicates but omits missing values.
    """
    return lines.combine_list_cells(read_lines(spark, data_dir))


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw title to its clean form, to validate the cleaning rules against real deliveries.

    Returns one row per ``raw_title``, with its clean ``title`` and its number of ``lines``.
    """
    return quality.map_raw_to_clean_titles(read_lines(spark, data_dir))


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that may be over-normalised, such as ``c++`` and ``c#`` both becoming ``c``.

    Returns one row per clean title with multiple spellings, including the most frequent spelling.
    """
    return quality.find_title_collisions(read_lines(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of the delivered columns.

    Returns one row per text column, with counts of null, marker, blank and filled cells.
    """
    return quality.profile_cells(read_lines(spark, data_dir))


def row_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line a content-based ID to detect duplicates across files.

    Returns one row per line: its ``row_id``, the number of ``copies`` sharing it, and an ``is_first``
    flag for the first occurrence.
    """
    return quality.hash_lines(read_lines(spark, data_dir))


def distinct_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each title pair as a measure of its reliability.

    Returns one row per job title and related title across all deliveries, with the number of ``lines``
    and ``files`` containing the pair.
    """
    return pairs.count_title_pairs(read_lines(spark, data_dir))


def co_listed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find related titles that frequently co-occur in suppliers' lists.

    Returns one row per pair found on three or more lines, with line counts for the pair and each title.
    """
    return pairs.count_cooccurrences(read_lines(spark, data_dir))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of incoming titles without shuffling them.

    Returns one row per UTC arrival day, plus a grand total with a null ``day``: the exact row count and
    approximate distinct counts of titles and related titles.
    """
    return sketches.estimate_daily_distinct_titles(read_lines(spark, data_dir))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of profile counts, as a baseline for outlier detection.

    Returns one row per percentile ``pct``, with its value and the exact number ``n`` of valid counts.
    """
    return sketches.estimate_count_quantiles(read_lines(spark, data_dir))


def approx_frequent_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent related titles, which will be hot keys downstream.

    Returns one row per frequent title, with its estimated ``mentions`` and the exact total of all mentions.
    """
    return sketches.estimate_frequent_related(read_lines(spark, data_dir))
