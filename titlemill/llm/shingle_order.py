"""Convert texts to shingle sets sorted in a global order, rarest shingles first.

A corpus has about as many shingles as words, far too many to shuffle one row each. Document frequencies
are computed by exchanging packed requests and responses instead:

1. Each chunk of documents (a ``portion``) sends its distinct shingles and their local counts to the hash
   buckets that own them. Even the most frequent shingle adds only one entry per portion to its bucket.
2. Each bucket sums the counts and responds to every request with the ranks of its shingles.
3. The responses are combined with the portion's inverted index (``roster``), which maps shingles to documents.

A shingle unique to one document cannot be in any intersection, so it is unranked and only counts toward set size.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from titlemill.llm.words import WHITE_SPACE_SPLIT_TABLE, split_words, window_hashes
from titlemill.operators.tasks import (
    lengths_to_offsets,
    slice_bytes,
    get_bytes_and_offsets,
    iter_batch_slices,
    concat_ranges,
    find_run_starts,
)

# Bytes of input text per portion and per hash bucket.
PORTION_BYTES = 4 * 2**20
BUCKET_BYTES = 8 * 2**20

# A response stores a shingle's frequency level in the high bits and its index within the bucket in these low bits.
_NUMBER_BITS = 26

_REQUEST_SCHEMA = "bucket bigint, portion bigint, shingles binary, counts binary, roster array<binary>"
_RESPONSE_SCHEMA = "bucket bigint, portion bigint, ranks binary, roster array<binary>"
_SET_SCHEMA = "doc_id bigint, text_hash bigint, size bigint, n_shared bigint, shared binary, prefix array<bigint>"


def build_ordered_sets(docs: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Build the ordered shingle set of each ``doc_id`` and ``text`` row, with its ``text_hash`` and set ``size``.

    ``n_shared`` counts the shingles that also occur in other documents. If there are enough to reach the
    threshold, ``shared`` holds their ranks (see ``unpack_ranks``); otherwise it is null. ``prefix`` holds the
    leading ranks for prefix filtering: any two sets that reach the threshold share at least one of them.
    """
    text_bytes = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    buckets = max(
        text_bytes // BUCKET_BYTES + 1,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Sort so that a retried task produces the same portions even if its rows arrive in a different order.
    sorted_df = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "text"
    ).sortWithinPartitions("doc_id", "text_hash")
    requests_df = sorted_df.mapInArrow(
        partial(_emit_rank_requests, words, buckets, PORTION_BYTES), _REQUEST_SCHEMA
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        _rank_shingles, _RESPONSE_SCHEMA
    )
    return responses_df.groupBy("portion").applyInArrow(
        lambda portion: _assemble_sets(portion, threshold), _SET_SCHEMA
    )


def unpack_ranks(shared: bytes) -> np.ndarray:
    """Decode a compressed, delta-encoded ``shared`` value into ascending ranks."""
    return np.cumsum(_decompress_ints(shared))


def build_shingle_postings(
    texts: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (64-bit shingle hash, text index) pairs as two parallel arrays."""
    hashes, offsets, *_ = split_words(texts, WHITE_SPACE_SPLIT_TABLE)
    word_counts = np.diff(offsets)
    # Pad each text so that one shorter than the shingle width still produces a single shingle.
    padded = np.insert(hashes, np.repeat(offsets[1:], words - 1), 0)
    window_counts = np.where(word_counts > 0, np.maximum(word_counts - words + 1, 1), 0)
    shingles = window_hashes(padded, words)[
        concat_ranges(offsets[:-1] + (words - 1) * np.arange(len(texts)), window_counts)
    ]
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    doc_indices = np.repeat(np.arange(len(texts)), window_counts)[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return shingles[is_first], doc_indices[is_first]


def _emit_rank_requests(
    words: int, buckets: int, portion_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    portion_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], portion_bytes):
            yield _build_rank_requests(
                batch[batch_slice], next(portion_ids), words, buckets
            )


def _build_rank_requests(
    docs: pa.RecordBatch, portion: int, words: int, buckets: int
) -> pa.RecordBatch:
    postings, doc_indices = build_shingle_postings(docs["text"], words)
    shingle_starts = find_run_starts(postings)
    shingles = postings[shingle_starts]
    counts = np.diff(shingle_starts, append=len(postings)).astype(np.uint16)
    bucket_ids = (
        (shingles >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    ).astype(np.int64)
    bucket_starts = find_run_starts(bucket_ids)
    key_columns = (
        docs["doc_id"].fill_null(0),
        docs["doc_id"].is_null(),
        docs["text_hash"],
    )
    inverted_index = [
        *(_compress_ints(column.to_numpy(False)) for column in key_columns),
        _compress_ints(counts),
        _compress_ints(doc_indices),
    ]
    # Route the inverted index through an arbitrary bucket, in a final request with no shingles.
    offsets = np.concatenate([bucket_starts, [len(shingles)] * 2])
    return pa.record_batch(
        {
            "bucket": np.append(bucket_ids[bucket_starts], hash((portion,)) % buckets),
            "portion": np.full(len(bucket_starts) + 1, portion),
            "shingles": slice_bytes(shingles, offsets),
            "counts": slice_bytes(counts, offsets),
            "roster": pa.array(
                [None] * len(bucket_starts) + [inverted_index], pa.list_(pa.binary())
            ),
        }
    )


def _rank_shingles(parcels: pa.Table) -> pa.Table:
    data, offsets = get_bytes_and_offsets(parcels["shingles"].combine_chunks())
    counts, _ = get_bytes_and_offsets(parcels["counts"].combine_chunks())
    _, inverse_indices = np.unique(data.view(np.uint64), return_inverse=True)
    doc_freqs = np.bincount(inverse_indices, counts.view(np.uint16))
    # Two levels per doubling of frequency are precise enough, as any consistent order gives correct results.
    levels = np.minimum(2 * np.log2(doc_freqs), 63).astype(np.uint32)
    ranks = np.where(
        doc_freqs > 1,
        levels << _NUMBER_BITS | np.cumsum(doc_freqs > 1, dtype=np.uint32),
        0,
    )
    packed_ranks = slice_bytes(ranks[inverse_indices], offsets // 8)
    return parcels.select(["bucket", "portion", "roster"]).add_column(
        2, "ranks", packed_ranks
    )


def _assemble_sets(responses: pa.Table, threshold: Fraction) -> pa.Table:
    doc_ids, is_null_id, text_hashes, counts, doc_indices = map(
        _decompress_ints, pc.list_flatten(responses["roster"]).to_pylist()
    )
    responses = responses.select(["bucket", "ranks"]).sort_by("bucket")
    data, offsets = get_bytes_and_offsets(responses["ranks"].combine_chunks())
    bucket_ranks = np.repeat(data.view(np.uint32), counts)
    bucket_ids = np.repeat(
        np.repeat(responses["bucket"].to_numpy(), np.diff(offsets) // 4), counts
    )

    sizes = np.bincount(doc_indices, minlength=len(doc_ids))
    n_shared = np.bincount(doc_indices[bucket_ranks > 0], minlength=len(doc_ids))
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0)
    is_candidate = prefix_lengths > 0

    posting_mask = (bucket_ranks > 0) & is_candidate[doc_indices]
    levels, local_indices = np.divmod(
        bucket_ranks[posting_mask].astype(np.int64), 2**_NUMBER_BITS
    )
    ranks = levels << 56 | bucket_ids[posting_mask] << _NUMBER_BITS | local_indices
    ranks = ranks[np.lexsort((ranks, doc_indices[posting_mask]))]
    rank_offsets = lengths_to_offsets(n_shared * is_candidate)
    shared = [
        _compress_ints(np.diff(doc_ranks, prepend=0)) if len(doc_ranks) else None
        for doc_ranks in np.split(ranks, rank_offsets[1:-1])
    ]
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, mask=is_null_id.astype(bool)),
            "text_hash": text_hashes,
            "size": sizes,
            "n_shared": n_shared,
            "shared": pa.array(shared, pa.binary()),
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths),
                ranks[concat_ranges(rank_offsets[:-1], prefix_lengths)],
            ),
        }
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd, byte-shuffling them first to group the zero bytes together."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
    )
