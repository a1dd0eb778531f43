"""Tokenize documents in id order, using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from titlemill.llm.columns import AliasedInput
from titlemill.operators.tasks import (
    lengths_to_offsets,
    slice_bytes,
    get_bytes_and_offsets,
    iter_batch_slices,
    ship_package,
)

# Byte budgets for the text encoded at a time, the uncached words per tokenizer call, and the word cache.
PORTION_BYTES = 6 * 2**20
ENCODE_CHUNK_BYTES = 4 * 2**10
CACHE_BYTES = 48 * 2**20

# Per-word encoding is enabled only if it produces the same ids as whole-text encoding on this sample.
_PROBE_TEXT = "It's  a test, isn't it?\nYes. No,\tx.y 3.5, 12 345 Café É ΟΔΟΣ. \n\n end...  'll é of the   a "

EncodedBatches = Iterator[tuple[pa.RecordBatch, pa.ListArray]]


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def map_encoded(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    map_func: Callable[[EncodedBatches], Iterator[pa.RecordBatch]],
    schema: str,
    *,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Range-partition the documents into shards by id and apply ``map_func`` to each shard's token ids.

    ``map_func`` receives batches of ``doc_id`` and ``shard`` with each text's token ids, terminated by ``end_id``.
    Null ids sort last and ties are broken by a hash of the text, so the order is deterministic across runs
    and task retries. The tokenizer file must be available at the given path on every executor.
    """
    ship_package(docs.sparkSession)
    input_df = AliasedInput(docs, doc_id=doc_id, text=text).rows
    input_df = input_df.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    sharded_df = (
        input_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", F.spark_partition_id())
    )
    encode = partial(_encode_batches, tokenizer_file, end_id)
    return sharded_df.mapInArrow(lambda batches: map_func(encode(batches)), schema)


class CachingTokenizer:
    """Tokenizer wrapper that caches token ids per word and encodes only cache misses.

    Tokenizers that split on whitespace and punctuation before merging produce the same ids for a word
    regardless of context. Other tokenizers fall back to whole-text encoding.
    """

    def __init__(self, path: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)
        self._by_word = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_word = self.encode(pa.array([_PROBE_TEXT])).to_pylist() == [
            expected_ids
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = (
            _mark_word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = slice_bytes(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        # Build the hash table from the batch's words (the smaller side) and probe it with the cached words.
        batch_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        uncached_words = words.take(misses)
        self._ids = pa.concat_arrays([self._ids, self._ask(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._uses = np.concatenate([self._uses, np.zeros(len(misses), np.int32)])
        self._uses[cache_indices] += 1
        ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            self._forget_rarer_half()
        return ids

    def _ask(self, words: pa.BinaryArray) -> pa.ListArray:
        ids = [np.zeros(0, np.int32)]
        token_counts = [np.zeros(0, np.int64)]
        for batch_slice in iter_batch_slices(words, ENCODE_CHUNK_BYTES):
            chunk = words[batch_slice].cast(pa.string()).to_numpy(False).tolist()
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            token_counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunk))
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(token_counts)), np.concatenate(ids)
        )

    def _forget_rarer_half(self) -> None:
        top_indices = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._words, self._ids, self._uses = (
            self._words.take(top_indices),
            self._ids.take(top_indices),
            self._uses[top_indices] // 2,
        )


_get_worker_tokenizer = lru_cache(maxsize=1)(CachingTokenizer)


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are guaranteed to start a new token.

    These are a space or newline after a non-whitespace character, and a period or comma after an ASCII
    letter. Characters are classified by their UTF-8 bytes, and Unicode ranges containing whitespace are excluded.
    """
    previous, current = data[:-1], data[1:]
    after_non_space = (previous > 0x20) & (previous < 0x7F)
    after_non_space[1:] |= (previous[:-1] >= 0xC3) & (previous[:-1] <= 0xDF)
    after_non_space[2:] |= (
        (previous[:-2] >= 0xE3) & (previous[:-2] <= 0xEF) & (previous[2:] != 0x80)
    )
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_non_space & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    is_boundary[1:-1] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    return is_boundary


def _encode_batches(
    tokenizer_file: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> EncodedBatches:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], PORTION_BYTES):
            ids = _get_worker_tokenizer(tokenizer_file).encode(
                batch["text"][batch_slice]
            )
            offsets = ids.offsets.to_numpy()
            terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
            yield batch[batch_slice], pa.ListArray.from_arrays(
                offsets + np.arange(len(offsets)), terminated_ids
            )
