"""Tests that the subspace join finds the same links as a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.support import rows
from titlemill.llm import embedding_dedup
from titlemill.llm.embedding_dedup import embedding_near_duplicates


def create_embeddings_df(spark, records: list[tuple], element_type: str = "float"):
    return spark.createDataFrame(
        records, f"vec_id bigint, embedding array<{element_type}>, label int"
    ).coalesce(3)


@pytest.mark.parametrize(
    ("dimensions", "axes", "block"),
    [(64, 8, 8192), (100, 8, 200), (64, 8, 40), (11, 3, 16)],
)
def test_links_match_brute_force_across_grid_resolutions(
    spark, monkeypatch, dimensions, axes, block
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(3)
    # A third of the vectors cluster around one centroid. The noise puts many pairs close to the threshold.
    centroids = rng.standard_normal((60, dimensions))[
        np.maximum(rng.integers(-30, 60, 600), 0)
    ]
    matrix = (
        centroids
        + rng.choice([0, 0.2, 0.27, 0.33], (600, 1))
        * rng.standard_normal(centroids.shape)
    ).astype("f4")
    ids = rng.permutation(600).tolist()
    labels = rng.choice([1, 1, 1, 2], 600).tolist()
    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    cosines = unit_vectors @ unit_vectors.T
    assert (abs(cosines - 0.93) < 0.002).sum() > 100

    expected = brute_force_components(
        ids, lambda a, b: labels[a] == labels[b] and cosines[a, b] >= 0.93
    )
    result = embedding_near_duplicates(
        create_embeddings_df(spark, list(zip(ids, matrix.tolist(), labels))),
        subspace_axes=axes,
    )
    assert rows(result) == rows(
        [
            (vec_id, n_links, min_id, vec_id == min_id)
            for vec_id, (n_links, min_id) in zip(ids, expected)
        ]
    )


def test_counts_links_in_large_cluster_without_pairwise_comparison(
    spark, monkeypatch, pairs_in_tiles
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 500)
    rng = np.random.default_rng(4)
    near_duplicates = rng.standard_normal(64) + 0.05 * rng.standard_normal((4000, 64))
    matrix = np.vstack([near_duplicates, rng.standard_normal((10, 64))])
    result = embedding_near_duplicates(
        create_embeddings_df(
            spark, [(n, vector, 1) for n, vector in enumerate(matrix.tolist())]
        )
    )
    assert rows(result) == rows(
        [(n, 3999, 0, n == 0) if n < 4000 else (n, 0, n, True) for n in range(4010)]
    )
    assert pairs_in_tiles.value <= 8 * 10 * 4010


def test_leaves_invalid_vectors_unlinked_and_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    unlinked = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    unlinked += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    unlinked += [(24, [-1.0, -2.0], 1), (None, None, None)]
    linked = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (None, [2.0, 4.0], 1),
        (31, [1e300, 2e300], 1),
    ]
    linked += [(32, [1e-300, 2e-300], 1)]
    input_df = with_conflicting_columns(
        create_embeddings_df(spark, unlinked + linked, "double"),
        "vector",
        "node",
        "kept",
        "identity",
    )
    expected = [(row[0], 0, row[0], True) for row in unlinked] + [
        (row[0], 4, 30, row[0] == 30) for row in linked
    ]
    assert rows(embedding_near_duplicates(input_df)) == rows(expected)


def test_empty_input_returns_empty_output(spark):
    assert embedding_near_duplicates(create_embeddings_df(spark, [])).isEmpty()
