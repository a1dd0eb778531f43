"""Tests that lines are removed by distinct site count and that sketch error does not affect the result."""

from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    has_python_stage,
    with_conflicting_columns,
)
from tests.support import rows
from titlemill.llm.line_dedup import MAX_LISTED_LINES, remove_cross_site_lines


@pytest.fixture(params=[MAX_LISTED_LINES, 0], ids=["listed", "joined"])
def either_way(request, monkeypatch):
    monkeypatch.setattr("titlemill.llm.line_dedup.MAX_LISTED_LINES", request.param)


def reference_line_dedup(records: list[tuple], min_sites: int) -> list[tuple]:
    def trim(line: str) -> str:
        return line.strip(" \t\x0b\x0c\r")

    sites_by_line = defaultdict(set)
    for _, text, site in records:
        for line in (text or "").split("\n"):
            if trim(line) and site is not None:
                sites_by_line[trim(line)].add(site)
    cleaned = []
    for doc_id, text, site in records:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if len(sites_by_line[trim(line)]) < min_sites
        ]
        cleaned.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                site,
                len(lines) - len(retained_lines),
            )
        )
    return cleaned


def test_removes_lines_by_distinct_site_count_not_frequency(spark, either_way):
    records = [
        (1, "Share this\nOurs\n\nfirst\nShare this", "a"),
        (2, "Ours\n  Share this\r\nOurs\n\nPair", "a"),
        (3, "Share this\n\nPair\n", "b"),
        (4, "Share this", "c"),
        (5, "Pair\nshare this\nShare this", None),
    ]
    result = remove_cross_site_lines(documents(spark, records), min_sites=3)
    assert not has_python_stage(result)
    assert rows(result.drop("source")) == rows(
        [
            (1, "Ours\n\nfirst", 2),
            (2, "Ours\nOurs\n\nPair", 1),
            (3, "\nPair\n", 1),
            (4, "", 1),
            (5, "Pair\nshare this", 1),
        ]
    )


@pytest.mark.parametrize("sketch_bits", [6, 10])
def test_threshold_is_exact_with_low_precision_sketches(spark, sketch_bits):
    site_counts = [1, 50, *range(290, 311), 900]
    records = [
        (n, "\n".join(f"on {k} sites" for k in site_counts if n < k), f"site {n}")
        for n in range(900)
    ]
    result = remove_cross_site_lines(documents(spark, records), 300, sketch_bits)
    assert rows(result) == rows(reference_line_dedup(records, 300))


@pytest.mark.parametrize("n_lines", [MAX_LISTED_LINES, MAX_LISTED_LINES + 1])
def test_uses_join_only_above_max_listed_lines(spark, capsys, n_lines):
    boilerplate = "\n".join(map(str, range(n_lines)))
    result = remove_cross_site_lines(
        documents(
            spark, [(1, f"one\n{boilerplate}", "a"), (2, f"{boilerplate}\ntwo", "b")]
        ),
        2,
    )
    assert rows(result) == rows([(1, "one", "a", n_lines), (2, "two", "b", n_lines)])
    result.explain()
    assert ("Join" in capsys.readouterr().out) == (n_lines > MAX_LISTED_LINES)


def test_handles_edge_cases_and_conflicting_columns(spark, either_way):
    records = [
        *EDGE_CASE_ROWS,
        (None, generate_text(3, 60), "d"),
        (11, generate_text(6, 30_000), "e"),
        (12, generate_text(3, 30), None),
    ]
    docs = with_conflicting_columns(
        documents(spark, records), "going", "lines", "text_hash", "n_lines_removed"
    )
    expected = [
        (*row, "clash", "clash", "clash", n_removed)
        for *row, n_removed in reference_line_dedup(records, 2)
    ]
    assert rows(remove_cross_site_lines(docs, min_sites=2)) == rows(expected)
    assert remove_cross_site_lines(documents(spark, [])).isEmpty()
