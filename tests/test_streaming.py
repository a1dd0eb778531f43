"""Check that streaming queries match batch SQL results across multiple micro-batches and crashes."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import Stop, rows, settings
from titlemill.operators.constraints import find_orphans
from titlemill.plans.warehouse import increments
from titlemill.plans.warehouse.model import Warehouse
from titlemill.sources import datasets
from titlemill.sources.datasets import (
    JOB_TITLES,
    RELATED_TITLES,
    STAGED_TITLES,
    stream_table,
)
from titlemill.streaming import (
    attempts,
    deliveries,
    queries,
    runner,
    volume,
    warehouse,
    watch,
)
from titlemill.streaming.repeats import deduplicate_by_key

STREAMING_QUERIES = [
    queries.watch_folder_import,
    queries.stream_merge_titles,
    queries.stream_upsert_titles,
    queries.stream_drop_repeated_rows,
    queries.stream_new_titles,
    queries.stream_daily_volume,
    queries.stream_warehouse_load,
    queries.stream_top_related_titles,
    queries.stream_unfinished_imports,
]


def start_crashing_job(name, stream, tables, apply, interval):
    """Wrap ``start_job`` so the second batch crashes once before and once right after its commit."""
    crash_points = iter([None, "before", "after"])

    def apply_and_crash(batch_df, txn):
        crash_point = next(crash_points, None)
        publish = txn.publish

        def crash():
            if crash_point == "after":
                publish()
            raise Stop

        apply(batch_df, txn)
        if crash_point:
            txn.publish = crash

    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="Stop"):
            runner.start_job(
                name, stream, tables, apply_and_crash, interval
            ).awaitTermination()
    return runner.start_job(name, stream, tables, apply, interval)


@pytest.fixture(scope="module")
def in_three_files(tmp_path_factory):
    return awkward.write(
        awkward.tables(seed=2), tmp_path_factory.mktemp("arriving"), files=3
    )


@pytest.fixture(scope="module")
def crashed(spark, in_three_files):
    """Run each streaming query with one micro-batch per file and two injected crashes."""

    def run_query(query):
        return query(spark, in_three_files).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(datasets, "BATCH_BYTES", 1)
        for module in (attempts, deliveries, volume, warehouse, watch):
            patch.setattr(module, "start_job", start_crashing_job)
        return {query: pool.submit(run_query, query) for query in STREAMING_QUERIES}


def test_removes_duplicates_within_and_across_arrow_batches(spark):
    keys = [0 if n % 3 else n % 40 for n in range(300)]
    input_df = spark.createDataFrame(
        [(key, [f"row {key}"]) for key in keys], "key int, content array<string>"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert rows(deduplicate_by_key(input_df, "key")) == rows(
            [(key, [f"row {key}"]) for key in set(keys)]
        )


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_batches(
    spark, in_three_files
):
    target = Warehouse.scratch(spark)
    txn = target.begin()
    txn.marks["last batch of warehouse_load"] = 7
    txn.publish()
    with pytest.raises(StreamingQueryException, match="its checkpoint is at 0"):
        warehouse.load_warehouse(
            stream_table(spark, in_three_files, STAGED_TITLES), target
        ).awaitTermination()


@pytest.mark.parametrize("small_batch_rows", [0, 100])
def test_orphan_rows_are_deferred_and_late_load_updates_parent(
    spark, tmp_path, monkeypatch, small_batch_rows
):
    monkeypatch.setattr(increments, "SMALL_BATCH_ROWS", small_batch_rows)
    target = Warehouse.scratch(spark)
    steps = [
        ((5, "chef", None, ["cook"]), [], []),
        ((7, "chef", 70, ["cook", "baker"]), [("chef", 70)], [(1,), (2,)]),
        ((6, "chef", 60, ["baker", "host"]), [("chef", 60)], [(1,), (2,), (3,)]),
    ]
    for months_old, (staged_row, expected_parents, expected_child_ids) in enumerate(
        steps
    ):
        path = awkward.append_file(STAGED_TITLES, [staged_row], tmp_path)
        os.utime(path, (path.stat().st_mtime - months_old * 30 * 86_400,) * 2)
        warehouse.load_warehouse(
            stream_table(spark, str(tmp_path), STAGED_TITLES), target
        ).awaitTermination()
        assert rows(target.read(JOB_TITLES)) == rows(expected_parents)
        assert rows(target.read(RELATED_TITLES).select("id")) == rows(
            expected_child_ids
        )
        assert find_orphans(
            target.read(RELATED_TITLES), target.read(JOB_TITLES), "job_title"
        ).isEmpty()
