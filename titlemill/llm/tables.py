"""Readers for the corpus tables, each stored as ``<name>.parquet`` in a data directory.

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` (the site or collection) and ``n_chars``;
* ``pages``: ``page_id``, ``url`` and ``html``;
* ``embeddings``: ``vec_id``, ``embedding`` and ``label``.
"""

from pyspark.sql import DataFrame, SparkSession

from titlemill.sources.datasets import table_path
from titlemill.storage import files

# Spark's minimum input split size.
_SPLIT_BYTES = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its stored schema."""
    return spark.read.parquet(files.escape_glob(table_path(data_dir, name)))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for text processing, repartitioning if the table is too small to use all cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        files.total_bytes(spark, table_path(data_dir, "documents"))
        < parallelism * _SPLIT_BYTES
    )
    return docs.repartition(parallelism, "doc_id") if is_small else docs
