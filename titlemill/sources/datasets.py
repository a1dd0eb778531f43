"""Input table schemas and readers. Each table is stored in the data directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from titlemill.operators.tuning import repartition_small_scan
from titlemill.storage import files
from titlemill.storage.tables import Table

# Maximum total file size per streaming micro-batch.
BATCH_BYTES = 256 * 2**30

LINE_KEY = ("file_id", "line_no")
LIST_CELLS = (
    "top_related_titles",
    *(f"unnamed_{position}" for position in range(3, 12)),
)
TEXT_CELLS = ("title", "pdl_count", *LIST_CELLS)

# Data lines from source files, split into fields but not cleaned. May contain duplicates.
TITLE_ROWS = Table(
    "title_rows",
    {
        "file_id": "bigint",
        "line_no": "int",
        "modified_at": "timestamp",
        "landed_at": "timestamp",
        **dict.fromkeys(TEXT_CELLS, "string"),
    },
)

# One row per drop (a file or directory created in a landing folder), with its content.
DROPPED_FILES = Table(
    "dropped_files",
    {
        "drop_id": "bigint",
        "file_path": "string",
        "is_directory": "boolean",
        "size_bytes": "bigint",
        "modified_at": "timestamp",
        "landed_at": "timestamp",
        "file_text": "string",
    },
)
FILE_VERSION = ("file_path", "modified_at", "size_bytes")

# The file watcher's log of import attempts per file version: started, then finished or failed.
IMPORT_ATTEMPTS = Table(
    "import_attempts",
    {
        "attempt_id": "bigint",
        "attempt_state": "string",
        "file_path": "string",
        "modified_at": "timestamp",
        "size_bytes": "bigint",
        "logged_at": "timestamp",
    },
)

# Staging input to the warehouse load: one row per load and cleaned title.
STAGED_TITLES = Table(
    "staged_titles",
    {
        "load_id": "bigint",
        "title": "string",
        "pdl_count": "int",
        "top_related_titles": "array<string>",
    },
)

# A dump of a legacy staging table, with counts and arrays serialised as strings.
STAGED_TEXT = Table(
    "staged_text",
    {"title": "string", "pdl_count": "string", "top_related_titles": "string"},
)

# Warehouse tables: job titles with their profile counts, and the related titles of each.
JOB_TITLES = Table("job_titles", {"job_title": "string", "pdl_count": "int"})
RELATED_TITLES = Table(
    "related_titles", {"id": "bigint", "job_title": "string", "related_title": "string"}
)
PAIR = ("job_title", "related_title")

TITLE_LOOKUP = Table("title_lookup", {"title_id": "bigint", "title": "string"})

# Seed rows for an empty warehouse.
BASE_TITLES = Table("base_titles", JOB_TITLES.columns)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data directory. It may be a single file or a directory of files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(table.ddl).parquet(
        files.escape_glob(table_path(data_dir, table.name))
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw source lines, repartitioning a small scan to parallelise cleaning."""
    return repartition_small_scan(read_table(spark, data_dir, TITLE_ROWS), *LINE_KEY)


def read_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the drops, repartitioning a small scan to parallelise parsing."""
    return repartition_small_scan(read_table(spark, data_dir, DROPPED_FILES), "drop_id")


def read_warehouse(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the parent table ``job_titles`` and the child table ``related_titles``."""
    return read_table(spark, data_dir, JOB_TITLES), read_table(
        spark, data_dir, RELATED_TITLES
    )


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table as a file stream, so that a backlog is processed in bounded micro-batches."""
    # File stream sources accept directories and globs; using a glob lets the path be a single file too.
    pattern = table_path(files.escape_glob(data_dir), "{" + table.name + "}")
    # The default maxFileAge would skip files that arrive with a modification time over a week old.
    reader = spark.readStream.schema(table.ddl).options(
        maxBytesPerTrigger=BATCH_BYTES, maxFileAge="36500d"
    )
    return reader.parquet(pattern)


def stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the same rows as ``read_lines``, for jobs that process the available files and then stop."""
    stream = stream_table(spark, data_dir, TITLE_ROWS)
    return repartition_small_scan(
        stream, *LINE_KEY, scan=read_table(spark, data_dir, TITLE_ROWS)
    )
