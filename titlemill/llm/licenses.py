"""Detect license texts and notices: find candidates by winnowing, then verify them by banded alignment.

Winnowing is from Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003). Words are case-insensitive runs of ASCII letters and digits, so line breaks,
punctuation and comment markers are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from titlemill.llm.columns import AliasedInput
from titlemill.llm.license_templates import TEMPLATES, Template
from titlemill.llm.words import (
    ASCII_ALPHANUMERIC_TABLE,
    Words,
    split_words,
    window_hashes,
)
from titlemill.operators.tasks import (
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    find_run_starts,
    ship_package,
)

# Limit the total template size because the templates are sent to every task.
MAX_TEMPLATE_CHARS = 16 * 2**20
PORTION_BYTES = 4 * 2**20

# Each grain is a pair of winnowing parameters: (n-gram size, window size). Texts with n + window - 1 consecutive
# words in common always share a fingerprint: 3 words for templates shorter than ``NOTICE_WORDS``, otherwise 6.
NOTICE_WORDS = 24
NOTICE_GRAIN = (2, 2)
TEXT_GRAIN = (3, 4)
# Minimum fraction of a template's fingerprints that must fall within a candidate's band to run alignment.
MIN_FINGERPRINT_SHARE = 0.2
# An alignment may deviate from the candidate diagonal by a quarter of the template length, clamped to this range.
MIN_BAND, MAX_BAND = 3, 32

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {"license": "string", "coverage": "float64", "start": "int64", "end": "int64"}
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    *,
    text: str = "text",
) -> DataFrame:
    """Add the sorted ``licenses`` found in each text and their ``license_matches``, without a shuffle.

    Each match contains the ``license``, its ``coverage`` (the fraction of template words matched), and a
    half-open span ``[start, end)`` in zero-based code points. Matches are ordered by position. Overlaps are
    resolved by highest alignment score, then highest coverage, then template order.

    Returns one row per input row, including duplicates. A null or empty text produces two empty arrays.
    Texts are not truncated. Empty input returns an empty result. Other columns are passed through unless
    they share a name with an added column.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_CHARS} characters."
        )
    ship_package(docs.sparkSession)
    scanner = _LicenseScanner(templates, min_coverage)

    @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def find_matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for chunk in iter_batch_slices(texts, PORTION_BYTES)
                for row in scanner.scan(texts[chunk])
            ],
            _MATCHES_TYPE,
        )

    aliased = AliasedInput(docs, text=text)
    scanned = aliased.rows.withColumn("matches", find_matches("text"))
    return aliased.restore(
        scanned,
        licenses="sort_array(array_distinct(matches.license))",
        license_matches="matches",
    )


def winnow(
    word_hashes: np.ndarray, ngram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints (the minimum n-gram hash in each sliding window) and their positions."""
    ngram_hashes = window_hashes(word_hashes, ngram_size)
    is_selected = np.zeros(len(ngram_hashes), bool)
    if len(ngram_hashes) >= window_size:
        min_offsets = sliding_window_view(ngram_hashes, window_size).argmin(axis=1)
        is_selected[min_offsets + np.arange(len(min_offsets))] = True
    return ngram_hashes[is_selected], np.flatnonzero(is_selected)


class Alignment(NamedTuple):
    """A local alignment's score, matched word and keyword counts, and inclusive word span in the text."""

    score: int = 0
    matched: int = 0
    keys: int = 0
    first: int = 0
    last: int = 0


def align(
    template: list[int],
    is_keyword: list[bool],
    text: np.ndarray,
    diagonal: int,
    band: int,
) -> Alignment:
    """Return the best local alignment that places template word ``i`` within ``band`` of ``i + diagonal``.

    Uses banded Smith-Waterman: a match scores 2, and a substitution, insertion or deletion costs 1. Ties go
    to the alignment that ends closest to the diagonal, so adjacent occurrences are all found.
    """
    offset = max(diagonal - band, 0)
    window = text[offset : max(diagonal + len(template) + band, 0)].tolist()
    empty = tuple(Alignment())
    best = (0, 0, empty)
    prev_row = [empty] * (2 * band + 2)
    for i, word in enumerate(template):
        row = [empty] * (2 * band + 2)
        band_start = i + diagonal - band
        for j in range(
            max(band_start, 0), min(band_start + 2 * band + 1, offset + len(window))
        ):
            k = j - band_start
            score, *rest = max(prev_row[k], prev_row[k + 1], row[k - 1])
            row[k] = (score - 1, *rest) if score > 1 else empty
            if window[j - offset] == word:
                score, n_matched, n_keywords, first, _ = prev_row[k]
                row[k] = max(
                    row[k],
                    (
                        score + 2,
                        n_matched + 1,
                        n_keywords + is_keyword[i],
                        first if n_matched else j,
                        j,
                    ),
                )
                best = max(best, (row[k][0], -abs(k - band), row[k]))
        prev_row = row
    return Alignment(*best[-1])


class _HashedTemplate:
    """A template's word hashes and fingerprints."""

    def __init__(self, template: Template):
        self.license = template.license
        segments = split_words(
            pa.array(re.split(r"[\[\]]", template.text)), ASCII_ALPHANUMERIC_TABLE
        )
        self.words = segments.hashes.tolist()
        self.is_key = np.repeat(
            np.arange(len(segments.bounds) - 1) % 2 == 1, np.diff(segments.bounds)
        ).tolist()
        self.key_words = set(compress(self.words, self.is_key))
        self.grain = NOTICE_GRAIN if len(self.words) < NOTICE_WORDS else TEXT_GRAIN
        self.band = min(max(len(self.words) // 4, MIN_BAND), MAX_BAND)
        self.fingerprints, self.positions = winnow(segments.hashes, *self.grain)
        if not len(self.fingerprints):
            raise ValueError(
                f"A template of {self.license} has too few words: {template.text!r}"
            )


class _FingerprintIndex:
    """Sorted inverted index from fingerprint to template and position, for one set of winnowing parameters."""

    def __init__(
        self, templates: list[_HashedTemplate], winnow_params: tuple[int, int]
    ):
        self._grain = winnow_params
        entries = sorted(
            (fingerprint, template_id, position)
            for template_id, template in enumerate(templates)
            if template.grain == winnow_params
            for fingerprint, position in zip(template.fingerprints, template.positions)
        )
        self._fingerprints, self._wordings, self._positions = map(
            np.array, zip(*entries)
        )

    def hits(self, words: Words) -> np.ndarray:
        """Return a 3 x N array with the text index, template index and diagonal of each fingerprint match."""
        fingerprints, positions = winnow(words.hashes, *self._grain)
        starts = np.searchsorted(self._fingerprints, fingerprints)
        is_indexed = self._fingerprints.take(starts, mode="clip") == fingerprints
        counts = (
            np.searchsorted(self._fingerprints, fingerprints[is_indexed], "right")
            - starts[is_indexed]
        )
        entries = concat_ranges(starts[is_indexed], counts)
        positions = np.repeat(positions[is_indexed], counts)
        text_ids = np.searchsorted(words.bounds, positions, "right") - 1
        return np.stack(
            [
                text_ids,
                self._wordings[entries],
                positions - words.bounds[text_ids] - self._positions[entries],
            ]
        )


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._wordings = list(map(_HashedTemplate, templates))
        self._indexes = [
            _FingerprintIndex(self._wordings, params)
            for params in {template.grain for template in self._wordings}
        ]
        self._min_coverage = min_coverage

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the license matches for each text."""
        words = split_words(texts, ASCII_ALPHANUMERIC_TABLE)
        verified = defaultdict(set)
        for text_id, template_id, diagonal in self._candidates(words):
            template = self._wordings[template_id]
            word_hashes = words.hashes[
                words.bounds[text_id] : words.bounds[text_id + 1]
            ]
            window = word_hashes[
                max(diagonal - template.band, 0) : diagonal
                + len(template.words)
                + template.band
            ]
            if not template.key_words.issubset(window.tolist()):
                continue
            alignment = align(
                template.words, template.is_key, word_hashes, diagonal, template.band
            )
            coverage = alignment.matched / len(template.words)
            if coverage >= self._min_coverage and alignment.keys == sum(
                template.is_key
            ):
                verified[text_id].add(
                    (
                        -alignment.score,
                        -coverage,
                        template_id,
                        alignment.first,
                        alignment.last,
                    )
                )
        return [
            (
                self._spans(texts[text_id], words, text_id, verified[text_id])
                if text_id in verified
                else []
            )
            for text_id in range(len(texts))
        ]

    def _candidates(self, words: Words) -> list[list[int]]:
        """Return the (text index, template index, diagonal) triples with enough fingerprint hits in their band."""
        hits = np.concatenate(
            [np.empty((3, 0), int), *(index.hits(words) for index in self._indexes)],
            axis=1,
        )
        if not hits.size:
            return []
        hits = hits[:, np.lexsort(hits[::-1])]
        text_ids, template_ids, diagonals = hits
        # Build a composite sort key, spaced so that no band includes hits from another text or template.
        keys = (text_ids * len(self._wordings) + template_ids) * (
            np.ptp(diagonals) + MAX_BAND + 1
        ) + diagonals
        bands, totals = np.array(
            [(template.band, len(template.fingerprints)) for template in self._wordings]
        )[template_ids].T
        hit_counts = np.searchsorted(keys, keys + bands, "right") - np.searchsorted(
            keys, keys - bands
        )
        run_starts = find_run_starts(keys)
        return hits[
            :,
            run_starts[
                hit_counts[run_starts] >= MIN_FINGERPRINT_SHARE * totals[run_starts]
            ],
        ].T.tolist()

    def _spans(
        self, text: pa.Scalar, words: Words, text_id: int, verified: set[tuple]
    ) -> list[tuple]:
        """Select the best non-overlapping matches and convert their word spans to code point offsets."""
        word_slice = slice(words.bounds[text_id], words.bounds[text_id + 1])
        code_points = lengths_to_offsets(
            np.frombuffer(text.as_buffer(), np.uint8) >> 6 != 0b10
        )
        starts = code_points[words.first_bytes[word_slice]]
        ends = code_points[words.first_bytes[word_slice] + words.lengths[word_slice]]
        is_covered = np.zeros(len(starts), bool)
        matches = []
        for _, negated_coverage, template_id, first, last in sorted(verified):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                matches.append(
                    (
                        self._wordings[template_id].license,
                        -negated_coverage,
                        starts[first],
                        ends[last],
                    )
                )
        return sorted(matches, key=lambda match: match[2])
