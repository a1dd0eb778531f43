"""Shared helpers for similarity joins: pairwise comparison in bounded tiles, and connected components.

Rows that behave identically in a join form an equivalence class, and only classes are compared. A class
is a ``node`` with a row count, ``copies``. Matching pairs are never shuffled: for each node, a tile emits
only the number of rows it matches and the representative of its component within the tile.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.operators.components import connected_components, union_components
from titlemill.operators.grouping import summarise
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.storage.workspace import materialise, materialise_with_metrics

# Takes a tile and the row indices of its two sides, and yields batches of matching pairs as two arrays
# of row indices. If both sides are the same rows, it must yield each pair in one direction only.
TileComparator = Callable[
    [pa.Table, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]
]

# Bit flags for the ``marks`` column. Two members of a cell are not compared if they share a flag: matches
# between GUEST nodes are found in other cells, and INSIDER nodes are already known to be connected.
GUEST, INSIDER = 1, 2
_MARKING_ROUNDS = 4
_TILE_EDGE_SCHEMA = "node bigint, leader bigint, links bigint"


def link_in_tiles(
    placements: DataFrame,
    cell: Sequence[str],
    classes: DataFrame,
    compare: TileComparator,
    block_weight: int,
) -> DataFrame:
    """Compare the classes within each cell and return rows of ``node``, ``leader`` and ``links``.

    ``placements`` has the ``cell`` key columns, ``node``, ``weight`` and ``marks``. Large cells are
    hash-partitioned into blocks of about ``block_weight`` whose members have the same flags. Each pair of
    blocks with no flag in common forms a tile, so all of a cell's comparisons are distributed across tasks.
    """
    block_counts = ", ".join(
        _block_count(f"IF(marks = {flags}, weight, 0)", block_weight)
        for flags in range(_MARKING_ROUNDS)
    )
    cell_stats = summarise(
        placements, by=cell, members="count(*)", blocks=f"array({block_counts})"
    ).filter("members > 1")
    candidate_blocks = f"IF(n > 0 AND (m & marks) = 0, sequence(m, m + {_MARKING_ROUNDS} * (n - 1), {_MARKING_ROUNDS}), array())"
    block_pairs = (
        join_skewed_aggregate(placements, cell_stats, cell)
        .join(classes, "node")
        .selectExpr(
            "* EXCEPT (weight, marks, members, blocks)",
            f"marks + {_MARKING_ROUNDS} * pmod(xxhash64(node), blocks[marks]) AS block",
            f"explode(flatten(transform(blocks, (n, m) -> {candidate_blocks}))) AS other",
        )
    )
    tiles = block_pairs.selectExpr(
        "* EXCEPT (other)",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )
    return tiles.groupBy(*cell, "low", "high").applyInArrow(
        lambda tile: _compute_tile_edges(compare, tile), _TILE_EDGE_SCHEMA
    )


def connect_in_tiles(
    placements: DataFrame,
    cell: Sequence[str],
    classes: DataFrame,
    compare: TileComparator,
    block_weight: int,
) -> DataFrame:
    """Like ``link_in_tiles``, for when only the connected components matter. Link counts are not accurate.

    In a skewed cell, all members are first compared with a one-block sample, which connects most of a
    large cluster of near-duplicates. The cell's largest component is then flagged ``INSIDER``, and only the
    remaining members are compared with the whole cell. The cost is thus linear in the cluster size, not quadratic.
    """
    cell_sizes = summarise(
        placements, by=cell, crowd=_block_count("weight", block_weight)
    )
    skewed_cells, metrics = materialise_with_metrics(
        cell_sizes.filter("crowd > 2"), cells="count(*)"
    )
    if not metrics.get("cells"):
        return link_in_tiles(placements, cell, classes, compare, block_weight)

    with_sizes = placements.join(skewed_cells, list(cell), "left")
    sampled = with_sizes.withColumn(
        "marks", F.expr(f"marks | IF(pmod(hash(node), crowd) > 0, {INSIDER}, 0)")
    )
    initial_links = materialise(
        link_in_tiles(sampled, cell, classes, compare, block_weight)
    )
    flagged = flag_largest_group(
        with_sizes.filter("crowd IS NOT NULL"),
        cell,
        connected_components(_to_edges(initial_links)),
    )
    return initial_links.union(
        link_in_tiles(flagged, cell, classes, compare, block_weight)
    )


def flag_largest_group(
    placements: DataFrame, cell: Sequence[str], groups: DataFrame
) -> DataFrame:
    """Set the ``INSIDER`` flag on the members of each cell's largest group. ``groups`` maps nodes to groups."""
    grouped = materialise(
        placements.join(groups.toDF("node", "own_group"), "node", "left")
    )
    group_sizes = summarise(
        grouped.filter("own_group IS NOT NULL"),
        by=[*cell, "own_group"],
        members="count(*)",
    )
    largest_groups = summarise(
        group_sizes, by=cell, largest="max(struct(members, own_group)).own_group"
    )
    flags = F.expr(f"marks | IF(own_group = largest, {INSIDER}, 0)")
    flagged = join_skewed_aggregate(grouped, largest_groups, cell, "left").withColumn(
        "marks", flags
    )
    return materialise(flagged.select(placements.columns))


def with_components(
    members: DataFrame, classes: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``first``, the minimum identity in the member's connected component.

    ``members`` has a sortable ``identity`` and a ``class_key``, which is null for members that match
    nothing. ``classes`` has ``class_key``, ``node``, ``copies``, the minimum identity ``first``, and
    ``linked_within``, which indicates whether the members of the class match each other.
    """
    tile_links, metrics = materialise_with_metrics(tile_links, rows="count(*)")
    edges = _to_edges(tile_links)
    components = (
        connected_components(edges)
        if metrics["rows"]
        else edges.toDF("node", "component")
    )
    external_links = summarise(tile_links, by="node", links="sum(links)").join(
        components, "node"
    )
    linked = classes.join(external_links, "node", "left").selectExpr(
        "class_key",
        "first",
        "coalesce(component, node) AS component",
        "coalesce(links, 0) + IF(linked_within, copies - 1, 0) AS n_links",
    )
    linked = materialise(linked.filter("n_links > 0"), "linked")
    resolved = join_skewed_aggregate(
        linked.drop("first"),
        summarise(linked, by="component", first="min(first)"),
        "component",
    )

    keyed_members = members.filter("class_key IS NOT NULL").join(
        resolved, "class_key", "left"
    )
    all_members = keyed_members.unionByName(
        members.filter("class_key IS NULL"), allowMissingColumns=True
    )
    defaults = ("coalesce(n_links, 0) AS n_links", "coalesce(first, identity) AS first")
    return all_members.selectExpr(*members.columns, *defaults)


def _block_count(weight: str, block_weight: int) -> str:
    """Build a SQL aggregate for the number of blocks needed to hold a group's members."""
    return f"(sum(least({weight}, {block_weight})) + {block_weight - 1}) DIV {block_weight}"


def _to_edges(tile_links: DataFrame) -> DataFrame:
    return tile_links.filter("node != leader").selectExpr(
        "node AS source", "leader AS target"
    )


def _compute_tile_edges(compare: TileComparator, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("node").combine_chunks()
    nodes, copies, block, low, high = (
        tile[name].to_numpy() for name in ("node", "copies", "block", "low", "high")
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for a, b in compare(tile, left, right) if len(left) and len(right) else ():
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        roots = union_components(roots, a, b)
    return pa.table(
        {"node": nodes, "leader": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)
