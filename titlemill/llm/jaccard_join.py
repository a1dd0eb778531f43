"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

1. Count all shingles and sort each document's set by ascending frequency (``shingle_order``).
2. Group equal-sized sets that differ only in document-unique shingles into one equivalence class. This
   covers exact duplicates and templated pages that differ only by a unique value.
3. Apply prefix filtering: two sets that meet the threshold must share a shingle in their prefixes. Each
   prefix shingle maps to one cell, and a set is assigned to the cells of its prefix shingles. The cell id is
   the shingle's minimum class id, so near-duplicates are co-located in a few cells, not one per shingle.
4. Index each cell's sets in a prefix tree and join them (``prefix_tree``). To avoid double counting, a pair
   is emitted only in the cell of its first common shingle.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from titlemill.llm import prefix_tree
from titlemill.llm.columns import AliasedInput
from titlemill.llm.linking import (
    GUEST,
    connect_in_tiles,
    link_in_tiles,
    with_components,
)
from titlemill.llm.shingle_order import build_ordered_sets, unpack_ranks
from titlemill.operators.grouping import summarise
from titlemill.operators.ids import with_unique_ids
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.operators.tasks import lengths_to_offsets, ship_package
from titlemill.storage.workspace import materialise, only_result_kept

# Approximate capacity of a prefix tree in shingles and in sets, whichever is reached first.
MAX_TREE_SHINGLES = 2**18
TREE_SETS = 2**9
# Maximum total bitmap size, in bits, for one batch of sets probing a tree.
MAX_PROBE_BITS = 2**28


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is a sequence of ``words`` words, ASCII-lowercased and identified by a 64-bit hash. A shorter
    text forms a single shingle. Returns one row per input row, with ``doc_id``, ``n_shingles``,
    ``component_id`` (the minimum id in its connected component), ``n_links`` (the number of other rows it
    matches), ``text_hash`` and ``kept``, which flags the first document of each component. Setting
    ``count_links=False`` omits ``n_links`` and is much cheaper for very large groups of near-duplicates.

    Each row is treated as a separate document, so duplicate rows match each other and share the same
    ``kept`` value. Ties on id are broken by the lower text hash. Null ids sort last. A null, empty or blank
    text has no shingles and no matches. Texts are not truncated. Empty input returns an empty result.
    Other columns are ignored.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    ship_package(docs.sparkSession)
    rows = AliasedInput(docs, doc_id=doc_id, text=text).rows.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    )
    return _run_similarity_join(
        rows, words, Fraction(threshold).limit_denominator(10**6), count_links
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the first document of each ``jaccard_join`` component, preserving all columns.

    Rows with the same id and text are deduplicated, even if the text is empty.
    """
    # Use a string join key: Spark would cast a struct key and shuffle the texts a second time.
    key_template = "concat_ws(':', bigint(doc_id), {}) AS identity"
    components = jaccard_join(
        docs, words, threshold, count_links=False, doc_id=doc_id, text=text
    )
    duplicate_keys = components.filter("NOT kept").selectExpr(
        key_template.format("text_hash")
    )
    aliased = AliasedInput(docs, doc_id=doc_id, text=text)
    rows = aliased.rows.selectExpr(
        "*", key_template.format("xxhash64(string(text))")
    ).drop("doc_id", "text")
    return aliased.restore(
        rows.dropDuplicates(["identity"]).join(duplicate_keys, "identity", "left_anti")
    )


@only_result_kept
def _run_similarity_join(
    docs: DataFrame, words: int, threshold: Fraction, count_links: bool
) -> DataFrame:
    sets = materialise(
        build_ordered_sets(docs, words, threshold), "shingle_sets"
    ).selectExpr(
        "*",
        "named_struct('no_id', doc_id IS NULL, 'id', doc_id, 'text_hash', text_hash) AS identity",
        "concat(size, ':', md5(shared)) AS class_key",
    )
    class_aggs = {
        name: f"any_value({name})" for name in ("size", "n_shared", "shared", "prefix")
    }
    candidates = sets.filter("shared IS NOT NULL")
    classes = summarise(
        candidates,
        by="class_key",
        copies="count(*)",
        first="min(identity)",
        **class_aggs,
    )
    linked_within_expr = (
        f"{_meets_equal_size_threshold('n_shared', threshold)} AS linked_within"
    )
    classes = materialise(with_unique_ids(classes, "node"), "classes").selectExpr(
        "*", linked_within_expr
    )

    edges = (link_in_tiles if count_links else connect_in_tiles)(
        materialise(_assign_cells(classes, threshold), "placements"),
        ["cell"],
        classes.select("node", "copies", "size", "shared"),
        partial(_find_similar_pairs, threshold),
        MAX_TREE_SHINGLES,
    )
    return with_components(
        sets.select("identity", "class_key", "size"), classes, edges
    ).selectExpr(
        "identity.id AS doc_id",
        "size AS n_shingles",
        "first.id AS component_id",
        *(["n_links"] if count_links else []),
        "identity.text_hash",
        "identity = first AS kept",
    )


def _assign_cells(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each class to cells, collecting the prefix shingles that map to each cell in ``leads``.

    A class is flagged ``GUEST`` if too few shingles follow these for it to match a set of equal size. This
    avoids comparing pages that share a template but overlap too little to meet the threshold.
    """
    weight = f"greatest(n_shared, {MAX_TREE_SHINGLES // TREE_SETS}) AS weight"
    postings = classes.selectExpr(
        "node", "size", "n_shared", weight, "posexplode(prefix) AS (passed, shingle)"
    )
    cells = summarise(
        postings, by="shingle", cell="min(node)", holders="count(*)"
    ).filter("holders > 1")
    return summarise(
        join_skewed_aggregate(postings, cells.drop("holders"), "shingle"),
        by=("cell", "node", "weight"),
        leads="collect_list(shingle)",
        marks=f"IF(bool_or({_meets_equal_size_threshold('n_shared - passed', threshold)}), 0, {GUEST})",
    )


def _meets_equal_size_threshold(overlap: str, threshold: Fraction) -> str:
    """Build a SQL predicate testing whether ``overlap`` meets the threshold for two sets of equal ``size``."""
    return f"({overlap}) * {threshold.denominator + threshold.numerator} >= 2 * size * {threshold.numerator}"


def _find_similar_pairs(
    threshold: Fraction, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rank_arrays = [unpack_ranks(shared) for shared in tile["shared"].to_pylist()]
    ranks, items = np.unique(np.concatenate(rank_arrays), return_inverse=True)
    sets = np.split(items, lengths_to_offsets(list(map(len, rank_arrays)))[1:-1])
    sizes = tile["size"].to_numpy()
    is_cell_shingle = np.zeros(len(ranks), bool)
    is_cell_shingle[
        np.searchsorted(ranks, pc.list_flatten(tile["leads"]).to_numpy())
    ] = True

    tree = prefix_tree.PrefixTree([sets[row] for row in left], sizes[left])
    for indices in map(
        np.array, batched(range(len(right)), max(MAX_PROBE_BITS // len(ranks), 1))
    ):
        rows, self_join_indices = right[indices], (
            indices if left[0] == right[0] else None
        )
        probes = prefix_tree.ProbeBitmaps(
            [sets[row] for row in rows], sizes[rows], len(ranks)
        )
        for left_idx, matches in prefix_tree.join(
            tree, probes, threshold, is_cell_shingle, self_join_indices
        ):
            yield np.full(len(matches), left[left_idx]), rows[matches]
