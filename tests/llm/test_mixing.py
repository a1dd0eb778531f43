"""Tests for mixing targets, quotas and draws against pure-Python redistribution and apportionment references."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    has_python_stage,
    with_conflicting_columns,
    words,
)
from tests.support import rows
from titlemill.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    expand_mix,
    allocate_shard_quotas,
)


def reference_capped_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Compute targets for cyclic weights 1, 2, 3, capping each at 3x its source size and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source in shares if shares[source] > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return targets | shares
        for source in sources_over_cap:
            targets[source] = 3.0 * sizes[source]
            del weights[source]


def assert_meets_targets(mix_rows: list, texts: dict | None = None) -> None:
    """Assert that the mix meets the capped targets for cyclic weights 1, 2, 3."""
    sizes, sampled_sizes = Counter(), Counter()
    for row in mix_rows:
        assert (
            row.size == len(words(texts[row.doc_id] if texts else row.text))
            and 0 <= row.taken <= 3 * row.size
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_capped_targets(sizes)
    assert all(
        row.source_size == sizes[row.source]
        and row.target == pytest.approx(targets[row.source])
        for row in mix_rows
    )
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.005, abs=1)


def generate_skewed_corpus() -> list[tuple]:
    rng = random.Random(9)
    sources = rng.choices(
        ["hot", "b", "c", "Z", "é", "tiny", None], [60, 10, 6, 5, 10, 1, 8], k=400
    )
    return [
        (n, generate_text(n, rng.choice([5, 80, 900])), source)
        for n, source in enumerate(sources)
    ]


def test_mix_meets_capped_targets_and_is_deterministic_per_seed(spark):
    def build_mix(docs, **options):
        return mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3)), **options)

    docs = documents(spark, generate_skewed_corpus())
    assert not has_python_stage(mix_df := build_mix(docs))
    mix_rows = sorted(mix_df.collect())
    assert_meets_targets(mix_rows)
    assert {row.taken // row.size for row in mix_rows} == {0, 1, 2, 3}
    assert (
        max(Counter(row.source for row in mix_rows if row.taken % row.size).values())
        == 1
    )

    shard_sizes = defaultdict(int)
    for row in mix_rows:
        word_indices = [
            i
            for draw in row.draws
            for i in range(draw.first_word, draw.first_word + draw.words)
        ]
        assert word_indices == [i % row.size for i in range(row.taken)]
        for draw in row.draws:
            shard_sizes[draw.shard] += draw.words
    assert len(shard_sizes) == 16 and max(shard_sizes.values()) < 1.02 * min(
        shard_sizes.values()
    )

    assert sorted(build_mix(docs.repartition(7, "text")).collect()) == mix_rows
    assert rows(build_mix(docs, seed=1).select("doc_id", "taken")) != rows(
        [(row.doc_id, row.taken) for row in mix_rows]
    )


def test_shard_quotas_match_sequential_block_allocation(spark):
    targets = {"a": 700.0, "b": 700.0, "c": 2111.5, "d": 9000.25, "e": 640.0}
    block_size = 3
    n_shards = 7
    total_blocks = round(sum(targets.values()) / block_size)
    allocated, expected = Counter(), []
    for shard in range(n_shards):
        offsets = allocated.copy()
        while allocated.total() < total_blocks * (shard + 1) // n_shards:
            allocated[
                max(
                    targets,
                    key=lambda source: targets[source] / (2 * allocated[source] + 1),
                )
            ] += 1
        expected += [
            (
                source,
                shard,
                block_size,
                offsets[source],
                allocated[source] - offsets[source],
            )
            for source in targets
        ]
    targets_df = spark.createDataFrame(
        [*targets.items(), ("nothing", 0.0)], "source_key string, target double"
    )
    assert rows(allocate_shard_quotas(targets_df, n_shards, block_size)) == rows(
        expected
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (20, None, "wordless")]),
        "lot",
        "stripe",
        "size",
        "weight",
    )
    mix_rows = mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3))).collect()
    assert_meets_targets(mix_rows)
    assert len(mix_rows) == len(EDGE_CASE_ROWS) + 1 and {
        (row.lot, row.stripe, row.weight) for row in mix_rows
    } == {("clash",) * 3}


@pytest.mark.parametrize(
    "content", [[], [(1, None, None), (2, " ", "a")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_corpus_yields_no_samples(spark, content):
    docs = documents(spark, content)
    mix_df = mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    assert rows(mix_df) == rows([(*row, 0, 0, 0.0, 0, []) for row in content])


def test_excludes_unweighted_sources_and_repeats_upsampled_documents(spark):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 100), "a"),
            (2, generate_text(2, 160), "b"),
            (3, "", "a"),
        ],
    )
    mix_df = mix_sources(
        docs,
        spark.createDataFrame(
            [("a", 0.1), ("absent", 5.0)], "source string, weight double"
        ),
    )
    assert rows(expand_mix(mix_df).select("doc_id", "taken")) == rows([(1, 260)] * 3)
