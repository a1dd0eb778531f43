"""Vectorised word splitting and hashing for batches of texts, with no per-word Python loop."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from titlemill.operators.tasks import (
    lengths_to_offsets,
    slice_bytes,
    get_bytes_and_offsets,
)

_SPACE = ord(" ")

# Byte translation tables that lowercase A-Z and map word delimiters to a space.
WHITE_SPACE_SPLIT_TABLE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
ASCII_ALPHANUMERIC_TABLE = bytes(
    byte if bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()

# Fibonacci hashing constant: the odd integer nearest to 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a batch of texts as flat arrays. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    first_bytes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Return each word's 64-bit hash and its byte span within its text. A null text has no words."""
    data, text_offsets = get_bytes_and_offsets(texts)
    # Insert a space before each text and after the last, so that every word is delimited on both sides.
    normalised = np.insert(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8),
        text_offsets,
        _SPACE,
    )
    text_starts = text_offsets + np.arange(1, len(text_offsets) + 1)
    in_word = normalised != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    words = slice_bytes(
        normalised[in_word], lengths_to_offsets(lengths)
    ).dictionary_encode()
    distinct_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    bounds = np.searchsorted(starts, text_starts)
    byte_offsets = starts - np.repeat(text_starts[:-1], np.diff(bounds))
    return Words(
        distinct_hashes[words.indices.to_numpy()], bounds, byte_offsets, lengths
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` consecutive words."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined += hashes[offset : offset + n_windows]
        combined ^= combined >> np.uint64(29)
        combined *= _HASH_MULTIPLIER
    return combined
