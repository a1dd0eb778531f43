"""A copy of the warehouse sharded by job title, so lookups benefit from partition pruning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlemill.operators.skew import left_join_skewed
from titlemill.plans.warehouse.model import Warehouse
from titlemill.sources.datasets import JOB_TITLES, PAIR, RELATED_TITLES
from titlemill.storage import files
from titlemill.storage.tables import Change, Snapshot, Table

SHARDED_PARENTS = Table(
    "job_titles_by_title", {**JOB_TITLES.columns, "shard": "int"}, ("shard",)
)
SHARDED_CHILDREN = Table(
    "related_titles_by_title", {**RELATED_TITLES.columns, "shard": "int"}, ("shard",)
)
# Unlike the copies above, this is synced with the child table. Its ``marks`` entry lists the indexed parts.
PAIR_INDEX = Table(
    "pair_index", {**dict.fromkeys(PAIR, "string"), "shard": "int"}, ("shard",)
)

SHARD_BYTES = 2**30
MIN_SHARDS, MAX_SHARDS = 4, 16384
# For lookups of up to this many titles, the title filter is pushed down to skip row groups, and
# the matching parent rows are broadcast.
MAX_FILTER_TITLES = 200


def store_by_title(warehouse: Warehouse, shards: int | None = None) -> Snapshot:
    """Write both tables hash-partitioned by job title and sorted by title within files.

    Defaults to one shard per GiB of child data. A shard skewed by a very common title is split
    across several tasks and files.
    """
    txn = warehouse.begin()
    shards = shards or _estimate_shard_count(txn)
    parents, children = (
        _shard_and_sort(txn.read(table), shards)
        for table in (JOB_TITLES, RELATED_TITLES)
    )
    txn.write(replace={SHARDED_PARENTS: parents, SHARDED_CHILDREN: children})
    txn.marks["title_shards"] = shards
    return txn.publish()


def read_shard_pairs(change: Change, titles: DataFrame) -> DataFrame:
    """Read all child pairs in the shards of the given ``job_title`` values, pruning other shards.

    The index is first updated with parts appended by other jobs. It is rebuilt if any indexed part
    was rewritten, or if the table has far outgrown its shard count.
    """
    paths = change.paths(RELATED_TITLES)
    target_shards = _estimate_shard_count(change)
    shards, indexed_paths = change.marks.get(PAIR_INDEX.name, (0, []))
    if 4 * shards <= target_shards or not set(indexed_paths) <= set(paths):
        shards = target_shards
        change.write(
            replace={PAIR_INDEX: _shard_and_sort(change.read(RELATED_TITLES), shards)}
        )
    elif new_paths := [path for path in paths if path not in indexed_paths]:
        change.write(
            append={
                PAIR_INDEX: _shard_and_sort(
                    change.read_parts(RELATED_TITLES, new_paths), shards
                )
            }
        )
    change.marks[PAIR_INDEX.name] = (shards, paths)
    shard_ids = [
        shard for (shard,) in titles.select(_shard_expr(shards)).distinct().collect()
    ]
    return change.read(PAIR_INDEX).filter(F.col("shard").isin(shard_ids)).drop("shard")


def append_indexed(change: Change, children: DataFrame) -> None:
    """Append child rows, also updating the ``read_shard_pairs`` index if it is currently in sync."""
    shards, indexed_paths = change.marks.get(PAIR_INDEX.name, (0, None))
    if indexed_paths == change.paths(RELATED_TITLES):
        change.write(
            append={
                RELATED_TITLES: children,
                PAIR_INDEX: _shard_and_sort(children, shards),
            }
        )
        change.marks[PAIR_INDEX.name] = (shards, change.paths(RELATED_TITLES))
    else:
        change.write(append={RELATED_TITLES: children})


def look_up_titles(snapshot: Snapshot, titles: DataFrame) -> DataFrame:
    """Return parent and child rows for the given ``job_title`` values, reading only their shards."""
    lookup_keys = titles.select(
        "job_title", _shard_expr(snapshot.marks["title_shards"]).alias("shard")
    )
    collected_keys = lookup_keys.take(MAX_FILTER_TITLES + 1)
    if len(collected_keys) <= MAX_FILTER_TITLES:
        shard_by_title = dict(collected_keys)
        predicate = F.col("shard").isin(set(shard_by_title.values())) & F.col(
            "job_title"
        ).isin(set(shard_by_title))
        parents = F.broadcast(snapshot.read(SHARDED_PARENTS).filter(predicate))
    else:
        predicate = F.col("shard").isin(
            [shard for (shard,) in lookup_keys.select("shard").distinct().collect()]
        )
        parents = (
            snapshot.read(SHARDED_PARENTS)
            .filter(predicate)
            .join(lookup_keys, "job_title", "left_semi")
            .hint("rebalance")
        )
    children = snapshot.read(SHARDED_CHILDREN).filter(predicate)
    return left_join_skewed(parents.drop("shard"), children.drop("shard"), "job_title")


def _estimate_shard_count(snapshot: Snapshot) -> int:
    size_bytes = sum(
        files.total_bytes(snapshot.home.spark, path)
        for path in snapshot.paths(RELATED_TITLES)
    )
    return min(max(size_bytes // SHARD_BYTES, MIN_SHARDS), MAX_SHARDS)


def _shard_and_sort(rows: DataFrame, shards: int) -> DataFrame:
    sharded = rows.withColumn("shard", _shard_expr(shards))
    return sharded.hint("rebalance", "shard").sortWithinPartitions("shard", "job_title")


def _shard_expr(shards: int) -> Column:
    return F.expr(f"int(pmod(xxhash64(job_title), {shards}))")
