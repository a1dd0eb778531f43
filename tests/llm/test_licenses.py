"""Tests that license scanning detects exact and edited templates at the correct offsets."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from titlemill.llm.license_templates import TEMPLATES, Template
from titlemill.llm.licenses import align, scan_licenses, winnow

MIT_TEXT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def find_license_matches(spark, texts: list[str], **options) -> list[list[tuple]]:
    """Return a list of ``(license, coverage, matched text)`` tuples for each text."""
    docs = documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    return [
        [
            (match.license, match.coverage, row.text[match.start : match.end])
            for match in row.license_matches
        ]
        for row in sorted(scan_licenses(docs, **options).collect())
    ]


def test_detects_each_template_with_correct_license_and_span(spark):
    notices = [
        re.sub(r"[\[\]]", "", template.text).rstrip(".") for template in TEMPLATES
    ]
    texts = [
        f"😀 {generate_text(n, 40)}\n{notice}.\n{generate_text(n + 100, 40)}"
        for n, notice in enumerate(notices)
    ]
    assert find_license_matches(spark, texts + notices) == 2 * [
        [(t.license, 1.0, notice)] for t, notice in zip(TEMPLATES, notices)
    ]


def test_coverage_counts_matched_words_despite_casing_comment_markers_and_edits(spark):
    original = re.findall(r"\w+", MIT_TEXT)
    edited = [
        *original[:20],
        "changed",
        *original[21:40],
        "two",
        "more",
        *original[40:60],
        *original[63:],
    ]
    commented = "# " + MIT_TEXT.upper().replace("\n", "\n# ")
    edited_matches, commented_matches, truncated_matches = find_license_matches(
        spark, [" ".join(edited), commented, " ".join(original[:45])]
    )
    assert edited_matches == [
        ("MIT", (len(original) - 4) / len(original), " ".join(edited))
    ]
    assert commented_matches == [("MIT", 1.0, commented[2:-1])]
    assert truncated_matches == []


def test_finds_multiple_notices_and_requires_keywords(spark):
    matches, missing_keyword_matches = find_license_matches(
        spark,
        [
            "All rights reserved. " * 3
            + "Released under the MIT License. Licensed under CC BY-NC 4.0.",
            "Released under the Acme License. All other rights are ours.",
        ],
    )
    assert [name for name, *_ in matches] == [
        *["All-rights-reserved"] * 3,
        "MIT",
        "CC-BY-NC-4.0",
    ]
    assert missing_keyword_matches == []


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(
        spark, [(1, "All rights", None), (2, "reserved", None)], partitions=1
    )
    assert rows(scan_licenses(docs).select("licenses")) == rows([([],), ([],)])


def test_winnowing_selects_minimum_ngram_hash_per_window():
    hashes = np.random.default_rng(1).integers(2**63, size=300).astype(np.uint64)
    ngram_hashes, _ = winnow(hashes, 3, 1)
    expected = {
        start + int(ngram_hashes[start : start + 5].argmin())
        for start in range(len(ngram_hashes) - 4)
    }
    assert winnow(hashes, 3, 5)[1].tolist() == sorted(expected)


def test_wide_band_score_matches_full_alignment():
    rng = random.Random(2)
    for _ in range(200):
        template, text = (rng.choices(range(4), k=rng.randint(1, 12)) for _ in range(2))
        scores = np.zeros((len(template) + 1, len(text) + 1), int)
        for i, template_word in enumerate(template):
            for j, text_word in enumerate(text):
                diagonal_score = scores[i, j] + (
                    2 if template_word == text_word else -1
                )
                scores[i + 1, j + 1] = max(
                    0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
                )
        assert (
            align(
                template,
                [False] * len(template),
                np.array(text),
                rng.randint(-3, 3),
                16,
            ).score
            == scores.max()
        )


def test_handles_edge_cases_conflicting_columns_and_custom_templates(spark):
    long_text = generate_text(7, 50_000)
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (10, f"{long_text} Use it as you like.", "a")]
    )
    result = scan_licenses(
        with_conflicting_columns(docs, "matches", "licenses"),
        [Template("Own", "use it as you [like]")],
    )
    expected_match = {
        "license": "Own",
        "coverage": 1.0,
        "start": len(long_text) + 1,
        "end": len(long_text) + 19,
    }
    matched_rows = {
        row["doc_id"]: row
        for row in result.toArrow().to_pylist()
        if row["license_matches"] or row["licenses"]
    }
    assert [
        (row["matches"], row["licenses"], row["license_matches"])
        for row in matched_rows.values()
    ] == [("clash", ["Own"], [expected_match])]
    assert rows(result.select(docs.columns)) == rows(docs)
    assert scan_licenses(documents(spark, [])).collect() == []
    assert find_license_matches(spark, ["All rights reserved."], templates=[]) == [[]]
    with pytest.raises(ValueError, match="too few words"):
        scan_licenses(docs, [Template("Short", "public domain")])
