"""Tests that the prefix-tree join finds the same links as a brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    brute_force_components,
    generate_text,
    shingles,
    with_conflicting_columns,
)
from tests.support import rows
from titlemill.llm import jaccard_join as module
from titlemill.llm import prefix_tree, shingle_order
from titlemill.llm.jaccard_join import drop_near_duplicates, jaccard_join

RESULT_COLUMNS = ["doc_id", "n_shingles", "n_links", "component_id"]


def brute_force_jaccard_join(
    records: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    ids = [row[0] for row in records]
    shingle_sets = [shingles(row[1], width) for row in records]

    def is_linked(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    return [
        (doc_id, len(shingle_set), *link_info)
        for doc_id, shingle_set, link_info in zip(
            ids, shingle_sets, brute_force_components(ids, is_linked)
        )
    ]


def generate_near_duplicates() -> list[tuple]:
    """Generate documents with similarities near the thresholds.

    Includes copies, chains of cumulative edits, templates with unique suffixes, and random texts
    drawn from a two-word vocabulary.
    """
    rng, texts = random.Random(4), []
    for cluster in range(8):
        base = generate_text(cluster, rng.choice([30, 70, 160])).split()
        for _ in range(rng.choice([3, 40])):
            edited = base[rng.choice([0, 0, 2]) :]
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                edited[rng.randrange(len(edited))] = rng.choice(
                    ["the", "of", f"stamp{len(texts)}"]
                )
            texts.append(" ".join(edited))
            base = edited if cluster % 2 and len(edited) > 20 else base
    texts += [
        f"{generate_text(20, length)} stamp{length}x{n}"
        for length in (8, 60)
        for n in range(12)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(80)]
    return [
        (doc_id, text, None)
        for doc_id, text in zip(rng.sample(range(10_000), len(texts)), texts)
    ]


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, Fraction(9, 10)), (5, Fraction(4, 5))]
)
def test_links_and_components_match_brute_force_with_small_chunks(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(shingle_order, "PORTION_BYTES", 3000)
    monkeypatch.setattr(shingle_order, "BUCKET_BYTES", 5000)
    monkeypatch.setattr(module, "TREE_SETS", 6)
    records = generate_near_duplicates()
    expected = brute_force_jaccard_join(records, width, threshold)
    assert len({row[2] for row in expected}) > 10
    assert rows(
        jaccard_join(documents(spark, records), width, float(threshold)).select(
            RESULT_COLUMNS
        )
    ) == rows(expected)


def test_components_only_mode_is_exact_and_prunes_pairs_in_large_cluster(
    spark, monkeypatch, pairs_in_tiles
):
    monkeypatch.setattr(module, "TREE_SETS", 8)
    rng = random.Random(11)
    base = generate_text(40, 400).split()
    deleted_positions = [rng.sample(range(400), 2) for _ in range(500)]
    cluster = [
        [word for n, word in enumerate(base) if n not in positions]
        for positions in deleted_positions
    ]
    records = [
        *generate_near_duplicates(),
        *((20_000 + n, " ".join(words), None) for n, words in enumerate(cluster)),
    ]
    result = jaccard_join(documents(spark, records), count_links=False).select(
        "doc_id", "component_id"
    )
    assert rows(result) == rows(
        [
            (row[0], row[-1])
            for row in brute_force_jaccard_join(records, 5, Fraction(4, 5))
        ]
    )
    assert pairs_in_tiles.value < len(cluster) ** 2 / 10


def test_prunes_below_threshold_pairs_that_share_a_template(spark, pairs_in_tiles):
    template = generate_text(50, 600)
    records = [
        (n, f"{template} {generate_text(100 + n, 90 + n)}", None) for n in range(1, 50)
    ] + [(0, template, None)]
    result = jaccard_join(documents(spark, records)).select(RESULT_COLUMNS)
    assert rows(result) == rows(brute_force_jaccard_join(records, 5, Fraction(4, 5)))
    assert pairs_in_tiles.value <= len(records)


def test_handles_edge_cases_casing_short_texts_and_threshold_boundary(spark):
    base_words = generate_text(30, 12).split()
    records = [
        *EDGE_CASE_ROWS,
        (20, " ".join(base_words), None),
        (21, "\n\t".join(base_words[:11]), None),
        (22, " ".join(base_words[:10]), None),
        (23, "ONE", None),
        (24, "one one", None),
        (25, "É", None),
        (26, "é", None),
        (27, generate_text(1, 60), None),
        (28, generate_text(6, 59_000), None),
    ]
    result = jaccard_join(
        with_conflicting_columns(
            documents(spark, records), "size", "n_links", "text_hash"
        ),
        3,
        0.9,
    )
    assert rows(result.select(RESULT_COLUMNS)) == rows(
        brute_force_jaccard_join(records, 3, Fraction(9, 10))
    )
    assert rows(result.filter("NOT kept").select("doc_id", "component_id")) == rows(
        [(21, 20), (23, -7), (None, 27), (2**62, 28)]
    )


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    duplicates = [
        (30, generate_text(2, 60), "x"),
        (31, generate_text(2, 59), "y"),
        (-1, generate_text(4, 60).upper().replace("É", "é"), "z"),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_ROWS, *duplicates]), "identity", "kept"
        )
    )
    expected = {*EDGE_CASE_ROWS, duplicates[2]} - {(6, generate_text(4, 60), "c")}
    assert rows(result) == rows([(*row, "clash", "clash") for row in expected])


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_tree_join_finds_all_pairs_with_eligible_first_common_item(threshold):
    rng = np.random.default_rng(5)
    bases = rng.random((4, 200)) < [[0.03], [0.2], [0.2], [0.9]]
    sets = [
        np.flatnonzero(bases[n % 4] ^ (rng.random(200) < n % 3 / 100))
        for n in range(90)
    ]
    sizes = np.array([len(items) + (n % 5 == 0) for n, items in enumerate(sets)])
    is_eligible = np.arange(200) % 4 > 0

    def is_linked(a: int, b: int) -> bool:
        common = np.intersect1d(sets[a], sets[b])
        return (
            len(common) >= threshold * int(sizes[a] + sizes[b] - len(common))
            and is_eligible[common[0]]
        )

    tree = prefix_tree.PrefixTree(sets[:50], sizes[:50])
    for start, end in ((0, 50), (50, 90)):
        probes = prefix_tree.ProbeBitmaps(sets[start:end], sizes[start:end], 200)
        matches = prefix_tree.join(
            tree, probes, threshold, is_eligible, None if start else np.arange(50)
        )
        pairs = sorted(
            sorted((int(a), int(start + b)))
            for a, probe_indices in matches
            for b in probe_indices
        )
        assert pairs and pairs == [
            [a, b]
            for a in range(50)
            for b in range(max(a + 1, start), end)
            if is_linked(a, b)
        ]
