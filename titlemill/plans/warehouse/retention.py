"""Find reclaimable storage left by expired versions of a warehouse or staging area."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.operators.grouping import summarise
from titlemill.storage import files
from titlemill.storage.tables import TableSet

VERSION_RETENTION = timedelta(days=7)


def find_unused_parts(
    tables: TableSet, retention: timedelta = VERSION_RETENTION
) -> DataFrame:
    """Return the ``folder`` and ``size_bytes`` of each part unreferenced for at least ``retention``.

    These parts hold overwritten rows or the output of interrupted jobs, and their owner can safely delete them.
    A part that predates a version and is not referenced by it can never be published again, so the result
    is valid even while jobs are running.
    """
    files_df = tables.spark.read.load(
        files.escape_glob(tables.folder), "binaryFile", recursiveFileLookup=True
    )
    relative_path_expr = f"substring(path, {len(tables.folder) + 2}) AS file_path"
    listing = files_df.selectExpr(
        relative_path_expr, "length AS size_bytes", "modificationTime AS modified_at"
    )
    files_before_cutoff = listing.filter(
        F.col("modified_at") <= datetime.now(UTC) - retention
    )
    version_files = files_before_cutoff.filter("file_path LIKE 'versions/%.json'")
    oldest_retained, published_at = version_files.selectExpr(
        "max(file_path)", "unix_micros(max(modified_at))"
    ).first()

    folder_col = F.concat(
        F.lit(f"{tables.folder}/"), F.substring_index("file_path", "/", 2)
    )
    part_files = listing.filter("file_path RLIKE '^[^/]+/part='").withColumn(
        "folder", folder_col
    )
    parts = summarise(
        part_files,
        by="folder",
        size_bytes="sum(size_bytes)",
        written_at="unix_micros(max(modified_at))",
    )
    referenced_paths = (
        [
            path
            for paths in tables.snapshot(oldest_retained).parts.values()
            for path in paths
        ]
        if oldest_retained
        else []
    )
    return parts.filter(
        (F.col("written_at") < F.lit(published_at))
        & ~F.col("folder").isin(referenced_paths)
    ).drop("written_at")
