"""Pack documents into sequences of power-of-two length, without padding or crossing document boundaries.

Implements the decomposition of Pouransari et al., "Dataset Decomposition: Faster LLM Training with
Variable Sequence Length Curriculum" (2024).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.llm.tokens import EncodedBatches, map_encoded
from titlemill.operators.grouping import summarise
from titlemill.operators.tasks import lengths_to_offsets, slice_bytes, concat_ranges
from titlemill.storage.workspace import materialise

_CHUNK_SCHEMA = "doc_id bigint, shard int, start bigint, length bigint, doc_tokens bigint, place bigint, ids binary"


def pack_by_powers_of_two(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into chunks that each form one sequence.

    A document yields chunks of ``max_length``, then one for each set bit of the remainder, longest
    first: 2,500 tokens become 2048, 256, 128, 64 and 4. Each row has the chunk's ``start`` and ``length`` in
    the document, ``doc_tokens``, and ``ids`` as little-endian unsigned 32-bit integers. ``sequence_id``
    is contiguous from 0, ordered by descending length, then document id and start. Each length is thus a
    bucket of consecutive sequences, from which a trainer can read batches with a fixed token count.

    Duplicate rows are treated as separate documents; null ids sort last. A null or empty text yields one
    chunk containing only ``end_id``. Texts are not truncated. Empty input gives an empty result. Other
    columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two.")
    chunk_fn = partial(_chunk_shard, max_length)
    chunks = materialise(
        map_encoded(
            docs,
            tokenizer_file,
            end_id,
            chunk_fn,
            _CHUNK_SCHEMA,
            doc_id=doc_id,
            text=text,
        ),
        "pieces",
    )

    # Small enough to broadcast: one row per task and power of two.
    buckets = summarise(chunks, by=("length", "shard"), size="count(*)")
    bucket_offsets = buckets.selectExpr(
        "length",
        "shard",
        "sum(size) OVER (ORDER BY length DESC, shard) - size AS first_id",
    )
    with_offsets = chunks.join(F.broadcast(bucket_offsets), ["length", "shard"])
    return with_offsets.selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "first_id + place AS sequence_id",
        "ids",
    )


def _chunk_shard(max_length: int, batches: EncodedBatches) -> Iterator[pa.RecordBatch]:
    """Yield the chunks of one shard. ``place`` is a chunk's index among the shard's chunks of the same length."""
    powers = max_length >> np.arange(max_length.bit_length())
    emitted_counts = np.zeros(len(powers), np.int64)
    for docs, token_ids in batches:
        doc_offsets = token_ids.offsets.to_numpy().astype(np.int64)
        doc_lengths = np.diff(doc_offsets)
        chunk_counts = doc_lengths[:, None] // powers
        chunk_counts[:, 1:] %= 2
        doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts.sum(axis=1))
        chunk_lengths = np.repeat(
            np.tile(powers, len(doc_lengths)), chunk_counts.ravel()
        )
        chunk_offsets = lengths_to_offsets(chunk_lengths)
        start_indices = emitted_counts + chunk_counts.cumsum(axis=0) - chunk_counts
        emitted_counts += chunk_counts.sum(axis=0)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "shard": docs["shard"].take(doc_indices),
                "start": chunk_offsets[:-1] - doc_offsets[doc_indices],
                "length": chunk_lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "place": concat_ranges(start_indices.ravel(), chunk_counts.ravel()),
                "ids": slice_bytes(
                    token_ids.values.to_numpy().astype("<u4"), chunk_offsets
                ),
            }
        )
