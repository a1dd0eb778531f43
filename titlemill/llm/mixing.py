"""Mix sources to target weights by allocating fixed-size blocks of words with the Sainte-Laguë method."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from titlemill.llm.columns import AliasedInput, word_count
from titlemill.operators.grouping import summarise
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.storage.workspace import materialise, materialise_with_metrics

# Each source is hashed into this many stripes per shuffle partition, so no window partition holds a whole source.
STRIPES_PER_PARTITION = 8
# The per-source table is processed by a single task, so its row count is limited.
MAX_SOURCES = 1_000_000
# Blocks are sized so that the smallest target spans at least this many, which bounds its rounding error.
MIN_BLOCKS = 200

# Null-safe join key that sorts by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('0', source), '1') AS source_key"


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = AliasedInput(docs, source=source).rows.select("source").distinct()
    cycle_index = (
        f"int((row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(cycle)})"
    )
    return sources.selectExpr(
        "source",
        f"array({', '.join(f'{weight}D' for weight in cycle)})[{cycle_index}] AS weight",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_passes: int = 3,
    shards: int = 16,
    max_block_words: int = 2048,
    seed: int = 0,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Sample word ranges from the documents and assign them to the shards of a weighted mix.

    ``weights`` has a ``weight`` per ``source``. A budget of ``total_share`` of all words is split among the
    sources by weight, with no source used more than ``max_passes`` times. Each source's documents are
    ordered by a seeded hash and split into fixed-size blocks, and each shard takes its quota in turn. The
    blocks are thus a random sample, yet at most one document per source is partially sampled. Adds:

    * ``size`` and ``source_size``: the word counts of the document and of its source;
    * ``target``: the source's target word count; the actual count differs by about a block at most;
    * ``taken``: the number of words sampled from the document, including repeats;
    * ``draws``: the sampled ranges, each with its ``shard``, offset ``first_word`` and length ``words``.

    Returns one row per input row, and is deterministic for a given seed regardless of partitioning. Rows with
    the same id and text are interchangeable. A null text has size 0 and is not sampled; a null source is
    treated as its own source; a source without a positive weight has target 0. Empty input gives an empty result.
    Other columns are passed through unless an added column has the same name.
    """
    aliased = AliasedInput(docs, doc_id=doc_id, text=text, source=source)
    sort_hash = f"xxhash64({int(seed)}L, doc_id, text)"
    rows = aliased.rows.selectExpr(
        "*", _SOURCE_KEY, f"{word_count('text')} AS size", f"{sort_hash} AS lot"
    )
    n_stripes = STRIPES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows = rows.selectExpr(
        "*", f"shiftright(lot, {64 - n_stripes.bit_length()}) AS stripe"
    ).drop("text", "source")
    stripe_key = ["source_key", "stripe"]

    stripes = materialise(summarise(rows, by=stripe_key, size="sum(size)"), "stripes")
    sizes, metrics = materialise_with_metrics(
        summarise(stripes, by="source_key", source_size="sum(size)"), n="count(*)"
    )
    if metrics.get("n", 0) > MAX_SOURCES:
        raise ValueError(
            f"There are {metrics['n']} sources. Group them into at most {MAX_SOURCES}."
        )
    source_weights = summarise(
        weights.selectExpr(_SOURCE_KEY, "weight"),
        by="source_key",
        weight="double(max(weight))",
    )
    targets = materialise(
        compute_capped_targets(
            sizes.join(source_weights, "source_key", "left"), total_share, max_passes
        ),
        "targets",
    )
    quotas = allocate_shard_quotas(targets, shards, max_block_words)
    shard_ends = summarise(
        quotas,
        by="source_key",
        ends="sort_array(collect_list((first_block + blocks) * block_words))",
    )
    plan = stripes.selectExpr(
        *stripe_key,
        f"{_cumulative_size_before('source_key', 'stripe')} AS stripe_start",
    )
    plan = join_skewed_aggregate(
        plan, targets.join(shard_ends, "source_key", "left"), "source_key"
    )

    with_offsets = rows.selectExpr(
        "*",
        f"{_cumulative_size_before('source_key, stripe', 'lot, doc_id')} AS start_in_stripe",
    )
    sampled = with_offsets.join(plan, stripe_key).selectExpr(
        "*", f"{_shard_overlaps('stripe_start + start_in_stripe', max_passes)} AS draws"
    )
    return aliased.restore(
        sampled,
        size="size",
        source_size="source_size",
        target="target",
        taken="aggregate(draws, 0L, (total, draw) -> total + draw.words)",
        draws="draws",
    )


def expand_mix(mix: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``taken / size`` times, rounding half up."""
    aliased = AliasedInput(mix, size="size", taken="taken")
    n_copies = "IF(size = 0, 0, int((2 * taken + size) DIV (2 * size)))"
    return aliased.restore(
        aliased.rows.selectExpr("*", f"explode(array_repeat(0, {n_copies}))")
    )


def compute_capped_targets(
    sources: DataFrame, total_share: float, max_passes: int
) -> DataFrame:
    """Compute the ``target`` word count of each ``source_key`` from its ``source_size`` and ``weight``.

    This is water-filling: repeatedly redistributing the excess of capped sources converges to one level of words
    per unit of weight. Sources reach their caps in order of ``cap / weight``. Each source yields a candidate
    level, assuming that only the sources before it are capped, and the true level is the maximum of these.
    """
    weighted = sources.selectExpr(
        "source_key",
        "source_size",
        "IF(weight > 0, weight, 0D) AS weight",
        f"IF(weight > 0, {int(max_passes)} * source_size, 0) AS cap",
    )
    # Sort descending so that the window frame only grows, which Spark evaluates in a single pass.
    suffix_window = "OVER (ORDER BY try_divide(cap, weight) DESC, source_key ROWS UNBOUNDED PRECEDING)"
    remaining_budget = f"{total_share}D * sum(source_size) OVER () - (sum(cap) OVER () - sum(cap) {suffix_window})"
    levels = weighted.selectExpr(
        "*", f"try_divide({remaining_budget}, sum(weight) {suffix_window}) AS level"
    )
    return levels.selectExpr(
        "source_key",
        "source_size",
        "least(double(cap), weight * max(level) OVER ()) AS target",
    )


def allocate_shard_quotas(
    targets: DataFrame, shards: int, max_block_words: int
) -> DataFrame:
    """Compute, per source and ``shard``, a quota of ``blocks`` of size ``block_words``, starting at ``first_block``.

    A source's k-th block has the quotient ``target / (2k - 1)``. Shards are filled in order with the
    highest quotients, breaking ties by source key, so that every prefix of the shards is proportional
    too. A source's block count can be bounded in advance to within half a block per source, so only
    the few blocks between these bounds are ranked.
    """
    block_words = f"greatest(least({int(max_block_words)}L, floor(min(target) OVER () / {MIN_BLOCKS})), 1L)"
    sources = targets.filter("target > 0").selectExpr(
        "source_key",
        "target",
        "sum(target) OVER () AS total",
        "count(*) OVER () AS sources",
        f"{block_words} AS block_words",
    )
    cumulative_budgets = sources.selectExpr(
        "*", f"explode(sequence(0, {shards - 1})) AS shard"
    ).selectExpr(
        "*", f"bigint(round(total / block_words)) * (shard + 1) DIV {shards} AS house"
    )
    bounded = cumulative_budgets.selectExpr(
        "*",
        "greatest(floor(target / total * (house - sources / 2) - 0.5), 0L) AS sure",
        "ceil(target / total * (house + sources / 2) + 0.5) AS most",
    )
    ranked = bounded.selectExpr(
        "*", "explode(sequence(sure + 1, most)) AS k"
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY shard ORDER BY target / (2 * k - 1) DESC, source_key) AS place",
        "house - sum(IF(k = sure + 1, sure, 0)) OVER (PARTITION BY shard) AS open",
    )
    allocated = summarise(
        ranked,
        by=("source_key", "shard", "block_words"),
        upto="max(sure) + count_if(place <= open)",
    )
    with_offsets = allocated.selectExpr(
        "*",
        "lag(upto, 1, 0L) OVER (PARTITION BY source_key ORDER BY shard) AS first_block",
    )
    return with_offsets.selectExpr(
        "source_key",
        "shard",
        "block_words",
        "first_block",
        "upto - first_block AS blocks",
    )


def _cumulative_size_before(partition_by: str, order_by: str) -> str:
    return f"sum(size) OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) - size"


def _shard_overlaps(doc_offset: str, max_passes: int) -> str:
    """Build SQL for a document's overlaps with the shards, whose ``ends`` are offsets in the source's repeated stream."""
    pass_offsets = f"transform(sequence(0, {int(max_passes) - 1}), pass -> pass * source_size + {doc_offset})"
    first_word = "greatest(coalesce(get(ends, shard - 1), 0L) - origin, 0L)"
    overlap = f"named_struct('shard', shard, 'first_word', {first_word}, 'words', least(stop - origin, size) - {first_word})"
    pass_overlaps = (
        f"filter(transform(ends, (stop, shard) -> {overlap}), draw -> draw.words > 0)"
    )
    return f"flatten(transform(filter({pass_offsets}, origin -> origin < array_max(ends)), origin -> {pass_overlaps}))"
