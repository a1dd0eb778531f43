"""Small synthetic corpora and pure-Python reference implementations for testing the operators."""

import random
import re
import string
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

_VOCABULARY = [
    "".join(random.Random(n).choices("aeinrstdhlé", k=2 + n % 7)) for n in range(3000)
]
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of ``n_words`` synthetic words, split into sentences and lines."""
    sampled_words = random.Random(seed).choices(_VOCABULARY, k=n_words)
    separators = {0: ".\n", 12: ". ", 18: ", "}
    return (
        "".join(
            word + separators.get(n % 24, " ")
            for n, word in enumerate(sampled_words, 1)
        ).rstrip(".,\n ")
        + "."
    )


# Covers nulls in every column; empty, blank and very long texts; a duplicate row; and an id with two texts.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\r\x0b\x0c", "b"),
    (None, generate_text(1, 60), "b"),
    (None, None, None),
    (4, generate_text(2, 60), None),
    (5, generate_text(3, 60), "c"),
    (5, generate_text(3, 60), "c"),
    (6, generate_text(4, 60), "c"),
    (6, generate_text(5, 70), "a"),
    (-7, "One", "É"),
    (8, "\x00 nul\u00a0joined 😀\u2028 ΟΔΟΣ İ\r\n", ""),
    (2**62, generate_text(6, 60_000), "a"),
    (9, "x" * 50_000, "b"),
]


def documents(spark, records: Sequence[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, source)`` tuples."""
    return spark.createDataFrame(list(records), DOCUMENTS_SCHEMA).coalesce(partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Append a column for each name, set to the literal ``clash``."""
    return df.select("*", *(F.lit("clash").alias(name) for name in names))


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    """Return the distinct ``width``-word shingles. A shorter text yields one shingle, or none if it has no words."""
    tokens = words((text or "").translate(_LOWER_CASE))
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Compare all pairs and return each row's link count and the minimum id in its connected component."""
    link_counts = [0] * len(ids)
    components = [{row} for row in range(len(ids))]
    for a, b in combinations(range(len(ids)), 2):
        if is_linked(a, b):
            link_counts[a] += 1
            link_counts[b] += 1
            if components[a] is not components[b]:
                components[a] |= components[b]
                for row in components[a]:
                    components[row] = components[a]
    min_ids = (
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    )
    return list(zip(link_counts, min_ids))


def has_python_stage(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs in Python rather than the JVM."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
