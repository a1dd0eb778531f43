"""Fixture for counting candidate pairs in similarity joins."""

import numpy as np
import pytest

from titlemill.llm import linking


@pytest.fixture
def pairs_in_tiles(spark, monkeypatch):
    """Return an accumulator that counts candidate pairs across all tiles of a join."""
    pair_count = spark.sparkContext.accumulator(0)
    original_link_in_tiles = linking.link_in_tiles

    def link_and_count(placements, cell, classes, compare, block_weight):
        def compare_and_count(tile, left: np.ndarray, right: np.ndarray):
            pair_count.add(len(left) * len(right))
            return compare(tile, left, right)

        return original_link_in_tiles(
            placements, cell, classes, compare_and_count, block_weight
        )

    for module in ("linking", "jaccard_join", "embedding_dedup"):
        monkeypatch.setattr(f"titlemill.llm.{module}.link_in_tiles", link_and_count)
    return pair_count
