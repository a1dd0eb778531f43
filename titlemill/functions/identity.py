"""Deterministic, content-based IDs that are stable across runs."""

from itertools import pairwise

# Represents null in the hash input.
NULL_PLACEHOLDER = "nan"


def row_hash(values: str) -> str:
    """Return the MD5 hash of a row's comma-joined values, given as a string array."""
    return f"md5(array_join({values}, ',', '{NULL_PLACEHOLDER}'))"


def format_uuid(digest: str) -> str:
    """Format a 32-digit hex digest as a UUID (8-4-4-4-12)."""
    groups = (
        f"substr({digest}, {start}, {end - start})"
        for start, end in pairwise((1, 9, 13, 17, 21, 33))
    )
    return f"concat_ws('-', {', '.join(groups)})"


def in_hash_sample(text: str, sampled_buckets: int) -> str:
    """Check whether the text hashes into the first ``sampled_buckets`` of 16 buckets.

    The bucket is the first hex digit of its MD5 hash. Unlike a random split, this is deterministic
    across runs and task retries.
    """
    return f"(int(conv(left(md5({text}), 1), 16, 10)) < {sampled_buckets})"
