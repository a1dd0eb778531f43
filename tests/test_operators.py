"""Compare the graph and similarity operators with brute-force results, running across multiple partitions."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest

from tests.support import rows, settings
from titlemill.operators import components, paths, propagation, similarity, two_steps
from titlemill.operators.components import connected_components
from titlemill.operators.ids import with_serial_ids
from titlemill.operators.similarity import find_one_edit_pairs, find_similar_sets
from titlemill.operators.skew import with_next_value, with_order_block
from titlemill.operators.two_steps import top_two_hop_targets
from titlemill.storage import tables
from titlemill.storage.workspace import materialise


@pytest.fixture(autouse=True)
def several_tasks(spark):
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 4,
        },
    ):
        yield


def random_edges(num_nodes: int, num_edges: int, seed: int) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    return {tuple(rng.sample(range(num_nodes), 2)) for _ in range(num_edges)}


def create_edges_df(spark, edges):
    return spark.createDataFrame(
        sorted(edges), "source bigint, target bigint"
    ).coalesce(2)


def build_adjacency(edges) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def reference_distances(start: int, edges) -> dict[int, int]:
    adjacency = build_adjacency(edges)
    distances = {start: 0}
    queue = [start]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def reverse_edges(edges) -> set[tuple[int, int]]:
    return {(target, source) for source, target in edges}


def test_connected_components_with_long_chain_and_star(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 1000)
    chain = random.Random(1).sample(range(1000, 4000), 3000)
    edges = (
        random_edges(400, 250, seed=1)
        | set(pairwise(chain))
        | {(n, 5000) for n in range(5001, 5500)}
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        actual = connected_components(create_edges_df(spark, edges)).collect()
    members = build_adjacency((row.component, row.node) for row in actual)
    assert sum(map(len, members.values())) == len(
        {node for edge in edges for node in edge}
    )
    for component, nodes in members.items():
        assert (
            nodes == reference_distances(component, edges | reverse_edges(edges)).keys()
        )


@pytest.mark.parametrize("length", [4, 5, 25, 700])
def test_find_chain_roots_resolves_chains_and_excludes_cycles(spark, length):
    pointers = {(n + 1, n) for n in range(length)} | {
        (1000, 1001),
        (1001, 1002),
        (1002, 1000),
        (1003, 1000),
    }
    assert rows(paths.find_chain_roots(create_edges_df(spark, pointers))) == rows(
        [(n, 0, n) for n in range(1, length + 1)]
    )


def test_shortest_distances_on_random_graph_with_directed_and_bidirectional_chains(
    spark, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 4)
    directed = set(pairwise([*range(100, 400), 3]))
    bidirectional = set(pairwise([*range(500, 800), 0]))
    detour = set(pairwise([7, *range(900, 910), 0]))
    edges = (
        random_edges(60, 130, seed=2)
        | directed
        | bidirectional
        | reverse_edges(bidirectional)
        | detour
    )
    distances_df = paths.shortest_distances_to(
        spark.range(1), create_edges_df(spark, edges)
    )
    assert dict(distances_df.collect()) == reference_distances(0, reverse_edges(edges))


@pytest.mark.parametrize(("length", "block_links"), [(3000, 10_000), (14, 12)])
def test_shortest_distances_on_chain_that_branches_at_every_node(
    spark, monkeypatch, length, block_links
):
    monkeypatch.setattr(paths, "PLAIN_PASSES", 1)
    monkeypatch.setattr(paths, "BLOCK_LINKS", block_links)
    nodes = [0, *random.Random(6).sample(range(100, 100 + length), length)]
    chain_edges = {
        (nodes[n + step], nodes[n]) for step in (1, 2) for n in range(length - 1)
    }
    edges = chain_edges | random_edges(6, 8, seed=6) | {(nodes[9], 1)}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": True}):
        distances_df = paths.shortest_distances_to(
            spark.range(1), create_edges_df(spark, edges)
        )
        assert dict(distances_df.collect()) == reference_distances(
            0, reverse_edges(edges)
        )


def test_page_rank_with_hub_edges_split_into_slices(spark, monkeypatch):
    monkeypatch.setattr(propagation, "SLICE_LINKS", 5)
    edges = random_edges(40, 50, seed=3) | {(0, n) for n in range(1, 35)}
    adjacency, scores = build_adjacency(edges), [1.0] * 45
    for _ in range(3):
        dangling_share = (
            sum(score for node, score in enumerate(scores) if not adjacency[node]) / 45
        )
        contributions = [
            sum(scores[a] / len(adjacency[a]) for a, b in edges if b == node)
            for node in range(45)
        ]
        scores = [
            0.15 + 0.85 * (contribution + dangling_share)
            for contribution in contributions
        ]
    ranks_df = propagation.page_rank(
        spark.range(45).toDF("node"), create_edges_df(spark, edges), passes=3
    )
    assert dict(ranks_df.collect()) == pytest.approx(dict(enumerate(scores)))


def test_label_propagation_separates_cliques_joined_by_one_edge(spark):
    cliques = [range(start, start + 6) for start in (0, 6, 12)]
    edges = {edge for clique in cliques for edge in combinations(clique, 2)} | {
        (5, 6),
        (11, 12),
    }
    labels = propagation.propagate_labels(create_edges_df(spark, edges)).collect()
    communities = build_adjacency((row.label, row.node) for row in labels)
    assert sorted(map(sorted, communities.values())) == list(map(list, cliques))


def test_label_propagation_logs_non_convergence(spark, caplog):
    edges = [(0, 1), (1, 2), (2, 3), (2, 5), (3, 4), (4, 5)]
    assert propagation.propagate_labels(create_edges_df(spark, edges)).count() == 6
    assert "do not settle" in caplog.text


@pytest.mark.parametrize(
    ("hub_links", "hub_paths"), [(3, 10**6), (8, 10**6), (1000, 10**6), (20, 12)]
)
def test_two_hop_counts_are_exact_regardless_of_hub_thresholds(
    spark, hub_links, hub_paths
):
    hub_edges = {(hub, n) for hub in range(3) for n in range(3 + hub, 60, hub + 1)}
    edges = (
        random_edges(60, 150, seed=4)
        | hub_edges
        | reverse_edges(random.Random(4).sample(sorted(hub_edges), 70))
    )
    adjacency, expected = build_adjacency(edges), []
    for node in range(60):
        counts = Counter(
            target
            for via in adjacency[node]
            for target in adjacency[via] - adjacency[node] - {node}
        )
        top_targets = sorted(counts, key=lambda target: (-counts[target], target))[:3]
        expected += [
            (node, target, counts[target], rank)
            for rank, target in enumerate(top_targets, start=1)
        ]
    assert rows(
        top_two_hop_targets(create_edges_df(spark, edges), 3, hub_links, hub_paths)
    ) == rows(expected)


def test_two_hop_work_scales_linearly_when_all_sources_share_a_growing_hub(
    spark, monkeypatch
):
    def count_materialised_rows(num_sources: int) -> int:
        rng, step_dfs = random.Random(7), []
        monkeypatch.setattr(
            two_steps,
            "materialise",
            lambda df: step_dfs.append(materialise(df)) or step_dfs[-1],
        )
        edges = {(hub, 100 + 6 * hub + n) for hub in range(1, 41) for n in range(6)}
        edges |= {(0, 10_000 + n) for n in range(num_sources)}
        edges |= {
            (1000 + n, hub)
            for n in range(num_sources)
            for hub in (0, *rng.sample(range(1, 41), 3))
        }
        top_two_hop_targets(create_edges_df(spark, edges), 3, hub_links=5)
        return sum(df.count() for df in step_dfs)

    assert count_materialised_rows(2000) < 4.5 * count_materialised_rows(500)


def test_candidate_pairs_scale_near_linearly_for_sets_of_frequent_items(spark):
    def count_keys_and_candidates(num_sets: int) -> int:
        rng = random.Random(8)
        members = [
            (n, item) for n in range(num_sets) for item in rng.sample(range(300), 5)
        ]
        ranked_df = materialise(
            similarity.rank_shared_items(
                spark.createDataFrame(members, "name int, item int"), 5
            )
        )
        keys_df = similarity.build_blocking_keys(ranked_df, Fraction(3, 5))
        return (
            keys_df.count()
            + similarity.find_candidate_pairs(keys_df, Fraction(3, 5)).count()
        )

    assert count_keys_and_candidates(8000) < min(
        6 * count_keys_and_candidates(2000), 100_000
    )


def test_one_edit_pairs_match_brute_force(spark):
    def is_one_edit_apart(a: str, b: str) -> bool:
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long[:n] + long[n + 1 :] == short for n in range(len(long)))

    all_texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("a 🚀", repeat=length)
    ]
    texts = sorted({"", "a", *random.Random(5).sample(all_texts, 200)})
    pairs_df = find_one_edit_pairs(spark.createDataFrame(zip(texts), "text string"))
    assert rows(pairs_df) == rows(
        [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 5), Fraction(1)])
def test_similar_sets_match_brute_force(spark, threshold):
    rng = random.Random(6)
    sets = [
        set(
            rng.choices(
                range(25), [1 / (n + 1) for n in range(25)], k=rng.randint(1, 14)
            )
        )
        for _ in range(150)
    ]
    sets += [set(range(start, start + 3000)) for start in (0, 0, 750, 751)]
    members_df = spark.createDataFrame(
        [(n, item) for n, items in enumerate(sets) for item in items], "n int, item int"
    )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 3 and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert rows(find_similar_sets(members_df, threshold, min_size=3)) == rows(expected)


def test_serial_ids_are_consecutive_in_sort_order(spark):
    sorted_df = spark.range(0, 3000, 3, 5).toDF("n").orderBy("n", ascending=False)
    assert rows(with_serial_ids(sorted_df, after=-5)) == rows(
        [(2997 - 3 * k, k - 4) for k in range(1000)]
    )


def test_with_next_value_matches_lead_across_blocks(spark):
    skewed_df = spark.range(300).selectExpr(
        "id", "CASE WHEN id % 100 = 0 THEN 'rare' ELSE 'hot' END AS key"
    )
    actual_df = with_next_value(
        with_order_block(skewed_df, "id", blocks=7), "key", ["id"], "id"
    ).drop("block")
    assert rows(actual_df) == rows(
        skewed_df.selectExpr("*", "lead(id) OVER (PARTITION BY key ORDER BY id)")
    )
