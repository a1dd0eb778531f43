"""Graph traversals of unbounded depth that need far fewer iterations than the longest path has edges."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.operators import propagation
from titlemill.operators.components import connected_components
from titlemill.operators.grouping import summarise
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.operators.tasks import concat_ranges, ship_package
from titlemill.storage.tables import Table, TableSet
from titlemill.storage.workspace import (
    delete_materialised,
    materialise,
    materialise_with_metrics,
    observe_metrics,
)

# Number of pointer jumps per iteration.
_POINTER_JUMPS = 4
# A search that has not converged after this many iterations is in the long, narrow parts of the graph.
PLAIN_PASSES = 12
# It then switches to relaxing blocks of at most this many edges, each within a single task.
BLOCK_LINKS = 250_000

_DISTANCES = Table("distances", {"node": "bigint", "hops": "bigint"})

# Returns the incoming edges of the given nodes, each with its target node's ``hops``.
IncomingEdgeLookup = Callable[[DataFrame], DataFrame]


def find_chain_roots(pointers: DataFrame) -> DataFrame:
    """Find each ``node``'s ``root`` and its ``depth`` below that root by pointer jumping.

    ``pointers`` has at most one ``target`` per ``source``; a node without one is a root. Roots and
    nodes whose chain leads into a cycle are omitted. Each iteration multiplies the distance covered.
    """
    state = materialise(
        pointers.selectExpr(
            "source AS node", "target AS root", "1L AS depth", "false AS arrived"
        )
    )
    covered_depth = 1
    while True:
        ancestors = state.toDF("root", "its_root", "its_depth", "it_arrived")
        active = state.filter("NOT arrived")
        for _ in range(_POINTER_JUMPS):
            active = active.join(ancestors, "root", "left").selectExpr(
                "node",
                "coalesce(its_root, root) AS root",
                "depth + coalesce(its_depth, 0) AS depth",
                "coalesce(it_arrived, true) AS arrived",
            )
        previous = state
        covered_depth = covered_depth * (_POINTER_JUMPS + 1)
        state, metrics = materialise_with_metrics(
            active.union(state.filter("arrived")), longest="max(IF(arrived, depth, 0))"
        )
        delete_materialised(previous)
        # Any longer chain would contain a node that was resolved right at the current depth limit.
        if (metrics["longest"] or 0) < covered_depth - 1:
            return state.filter("arrived").drop("arrived")


def shortest_distances_to(goals: DataFrame, links: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` to a goal for each ``node`` that can reach one over distinct, directed edges.

    Distances propagate backwards from the goals until convergence, with chains contracted to single
    edges. Each iteration writes and expands only the distances it improved. Edges and known distances
    stay partitioned, so only candidate distances are shuffled. Chains that branch at every node cannot
    be contracted, so a long-running search switches to relaxing whole blocks of edges.
    """
    contracted_edges = materialise(_contract_chains(links, goals))
    store = TableSet.scratch(links.sparkSession).begin()
    # Edges into the goals are needed only once, so they are not cached with the others.
    goal_predecessors = summarise(
        contracted_edges.join(goals.toDF("target"), "target"),
        by="source AS node",
        hops="min(length)",
    )
    frontier = goal_predecessors.union(goals.selectExpr("*", "0L"))
    with ExitStack() as stack:

        def partition_and_cache(df: DataFrame, key: str) -> DataFrame:
            df = df.repartition(key).sortWithinPartitions(key).persist()
            stack.callback(df.unpersist)
            return df

        def build_edge_lookup(edges: DataFrame) -> IncomingEdgeLookup:
            degrees = summarise(edges, by="target AS node", degree="count(*)")
            hubs = materialise(degrees.filter(f"degree >= {propagation.SLICE_LINKS}"))
            send = stack.enter_context(
                propagation.sender(edges.selectExpr("target", "struct(*)"), hubs)
            )
            return lambda reached: send(reached.join(hubs, "node", "left")).select(
                "target.*", "hops"
            )

        non_goal_edges = materialise(
            contracted_edges.join(goals.toDF("target"), "target", "left_anti")
        )
        relax, cached_parts = (
            partial(_relax_edges, build_edge_lookup(non_goal_edges)),
            {},
        )
        for iteration in count():
            frontier, observation = observe_metrics(frontier, nearest="min(hops)")
            store.write(append={_DISTANCES: frontier})
            if (min_hops := observation.get.get("nearest")) is None:
                return summarise(store.read(_DISTANCES), by="node", hops="min(hops)")
            if iteration == PLAIN_PASSES:
                settled = (
                    store.read(_DISTANCES).filter(f"hops <= {min_hops}").select("node")
                )
                blocks = materialise(_partition_edges(contracted_edges, settled))
                relax = partial(
                    _relax_blocks,
                    build_edge_lookup(blocks),
                    partition_and_cache(blocks, "block"),
                )
            for path in store.paths(_DISTANCES) - cached_parts.keys():
                cached_parts[path] = partition_and_cache(
                    store.read_parts(_DISTANCES, [path]).toDF("known_node", "hops"),
                    "known_node",
                )
            candidates = summarise(
                relax(store.written(_DISTANCES)), by="node", offer="min(offer)"
            )
            known_distances = reduce(
                DataFrame.union, map(cached_parts.get, store.paths(_DISTANCES))
            )
            frontier = candidates.join(
                known_distances,
                F.expr("node = known_node AND hops <= offer"),
                "left_anti",
            ).toDF("node", "hops")


def _relax_edges(links_into: IncomingEdgeLookup, reached: DataFrame) -> DataFrame:
    return links_into(reached).selectExpr("source AS node", "hops + length AS offer")


def _relax_blocks(
    links_into: IncomingEdgeLookup, by_block: DataFrame, reached: DataFrame
) -> DataFrame:
    """Compute the shortest distances within each ``block`` that has an edge to a reached node."""
    ship_package(reached.sparkSession)
    entries = links_into(reached).selectExpr(
        "block AS entered", "source AS node", "hops + length AS offer"
    )
    links = by_block.join(entries.selectExpr("entered AS block"), "block", "left_semi")
    return (
        links.groupBy("block")
        .cogroup(entries.groupBy("entered"))
        .applyInArrow(_search_block, "node bigint, offer bigint")
    )


def _search_block(links: pa.Table, entries: pa.Table) -> pa.Table:
    """Relax the edges of one block backwards, one frontier at a time, until no distance improves."""
    links = links.sort_by("target")
    nodes, endpoints = np.unique(
        np.r_[links["source"], links["target"]], return_inverse=True
    )
    (sources, targets), lengths = np.split(endpoints, 2), links["length"].to_numpy()
    edge_offsets = np.searchsorted(targets, np.arange(len(nodes) + 1))
    distances = np.full(len(nodes), unreached := np.iinfo(np.int64).max)
    candidate_nodes = np.searchsorted(nodes, entries["node"])
    candidate_distances = entries["offer"].to_numpy()
    while len(
        frontier := np.unique(
            candidate_nodes[candidate_distances < distances[candidate_nodes]]
        )
    ):
        np.minimum.at(distances, candidate_nodes, candidate_distances)
        in_edges = concat_ranges(
            edge_offsets[frontier], edge_offsets[frontier + 1] - edge_offsets[frontier]
        )
        candidate_nodes = sources[in_edges]
        candidate_distances = distances[targets[in_edges]] + lengths[in_edges]
    return pa.table({"node": nodes, "offer": distances}).filter(distances < unreached)


def _partition_edges(links: DataFrame, settled: DataFrame) -> DataFrame:
    """Partition the outgoing edges of unsettled nodes into blocks, mostly keeping connected edges together."""
    pending_edges = links.join(settled.toDF("source"), "source", "left_anti")
    unsettled_subgraph = materialise(
        pending_edges.join(settled.toDF("target"), "target", "left_anti")
    )
    with_component = pending_edges.join(
        connected_components(unsettled_subgraph).toDF("source", "region"),
        "source",
        "left",
    )
    block_expr = f"monotonically_increasing_id() div {BLOCK_LINKS} AS block"
    return with_component.orderBy("region", "source", "target").selectExpr(
        *links.columns, block_expr
    )


def _contract_chains(links: DataFrame, goals: DataFrame) -> DataFrame:
    """Extend each edge to the next goal, branch or dead end, and record the resulting ``length``.

    A shortest path never backtracks, so the reverse edge does not count as a branch.
    """
    successors = summarise(
        links,
        by="source AS target",
        ways="count(*)",
        low="min(target)",
        high="max(target)",
    )
    chain_nodes = successors.filter("ways <= 2").join(
        goals.toDF("target"), "target", "left_anti"
    )
    chain_edges = join_skewed_aggregate(links, chain_nodes, "target").filter(
        "ways - int(source IN (low, high)) = 1"
    )
    edge_pointers = chain_edges.selectExpr(
        "array(source, target)", "array(target, IF(source = low, high, low))"
    )
    chains = find_chain_roots(edge_pointers.toDF("source", "target"))
    chain_ends = chains.selectExpr(
        "node[0] AS source", "node[1] AS target", "root[1] AS chain_end", "depth"
    )
    return links.join(chain_ends, ["source", "target"], "left").selectExpr(
        "source",
        "coalesce(chain_end, target) AS target",
        "1 + coalesce(depth, 0) AS length",
    )
