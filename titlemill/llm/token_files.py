"""Store token ids in ORC files that support parallel reads and lookups by document id.

A token directory contains ``documents``, with one file per shard of consecutive document ids, and ``shards``,
with each shard's global token offset. ``shards`` is written last, so it also serves as the completion
marker. ORC stores the integers run-length encoded in stripes, each of which one task can read. Every
stripe has min/max statistics on the document id, and every row group also has a Bloom filter on it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.llm.tokens import EncodedBatches, map_encoded
from titlemill.operators.grouping import summarise
from titlemill.storage import files

DOCUMENT_SCHEMA = (
    "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, ids array<int>"
)
SHARD_SCHEMA = "shard int, shard_start bigint"


def write_token_files(
    docs: DataFrame,
    token_dir: str,
    tokenizer_file: str,
    end_id: int,
    stripe_bytes: int = 16 * 2**20,
    index_stride: int = 1000,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new directory in document id order.

    Texts are shuffled once and tokenized in the task that writes them. ``index_stride`` is the number of
    documents per row group; ORC requires at least 1000.

    Each row is a document, including duplicates; null ids sort last. Null or empty text encodes to just
    ``end_id``. Texts are not truncated. Empty input reads back as an empty table. Other columns are ignored.
    """
    encoded_df = map_encoded(
        docs,
        tokenizer_file,
        end_id,
        _with_positions,
        DOCUMENT_SCHEMA,
        doc_id=doc_id,
        text=text,
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.create.index": "true",
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded_df.write.options(**options).orc(f"{token_dir}/documents")

    shard_sizes_df = summarise(
        _read_orc(docs.sparkSession, token_dir, "documents", DOCUMENT_SCHEMA),
        by="shard",
        size="sum(n_tokens)",
    )
    shard_sizes_df.selectExpr(
        "shard", "sum(size) OVER (ORDER BY shard) - size AS shard_start"
    ).write.orc(f"{token_dir}/shards")


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader, which skips stripes and row groups that cannot match.
    """
    # Small enough to broadcast: one row per write task.
    shards_df = F.broadcast(_read_orc(spark, token_dir, "shards", SHARD_SCHEMA))
    documents_df = _read_orc(spark, token_dir, "documents", DOCUMENT_SCHEMA).join(
        shards_df, "shard"
    )
    return documents_df.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )


def _read_orc(
    spark: SparkSession, token_dir: str, subdir: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).orc(files.escape_glob(f"{token_dir}/{subdir}"))


def _with_positions(batches: EncodedBatches) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for docs, ids in batches:
        offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
        tokens_written = offsets[-1]
        positions = {"start_in_shard": offsets[:-1], "n_tokens": np.diff(offsets)}
        yield pa.record_batch(
            {"doc_id": docs["doc_id"], "shard": docs["shard"], **positions, "ids": ids}
        )
