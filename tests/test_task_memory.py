"""More input gives a job more tasks, not larger ones. All titles are made up for the tests."""

import json
from collections.abc import Callable
from pathlib import Path

from tests.support import rows, settings
from titlemill.plans.cleaning import pairs
from titlemill.plans.intake import large_delivery
from titlemill.plans.intake.staging import Staging
from titlemill.sources.datasets import LIST_CELLS


def run_with_peak_memory[T](spark, job: Callable[[], T]) -> tuple[T, int]:
    """Run a job and return its result and the highest per-task peak execution memory from the event log."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    (event_log,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local*"
    )
    listener_bus.waitUntilEmpty()
    offset = event_log.stat().st_size
    # Coalescing the smaller input's tiny partitions would make its tasks as large as those of the larger input.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = job()
    listener_bus.waitUntilEmpty()
    events = map(json.loads, event_log.read_bytes()[offset:].split(b"\n")[1:-1])
    return result, max(
        event["Task Metrics"]["Peak Execution Memory"]
        for event in events
        if "Task Metrics" in event
    )


def generate_lines_df(spark, num_lines: int, *cell_exprs: str):
    """Generate lines numbered by ``id``, filling the leading list cells from the given SQL expressions."""
    padded_exprs = [*cell_exprs, *["string(NULL)"] * len(LIST_CELLS)]
    aliased_exprs = (
        f"{expr} AS {name}" for expr, name in zip(padded_exprs, LIST_CELLS)
    )
    return spark.range(num_lines).selectExpr(
        "id div 100 AS file_id", "int(id % 100) AS line_no", *aliased_exprs
    )


def test_cooccurrence_task_memory_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setitem(vars(pairs), "TASK_PAIR_BYTES", 4 * 2**20)

    def measure_peak_memory(count: int) -> int:
        lines_df = generate_lines_df(
            spark,
            count,
            "'Baker'",
            "'chef'",
            *(f"md5(string(8 * id + {n}))" for n in range(8)),
        )
        actual, peak_memory = run_with_peak_memory(
            spark, lambda: rows(pairs.count_cooccurrences(lines_df))
        )
        assert actual == rows([("baker", "chef", count, count, count)])
        return peak_memory

    assert measure_peak_memory(24_000) < 2 * measure_peak_memory(4_000)


def test_cooccurrence_counts_are_exact_when_hot_key_is_split_across_tasks(spark):
    lines_df = generate_lines_df(
        spark, 302, "'baker'", "concat('cook ', id div 3)", "' Baker'", "' '"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = rows(pairs.count_cooccurrences(lines_df.union(lines_df)))
    assert actual == rows([("baker", f"cook {n}", 3, 302, 3) for n in range(100)])


def test_import_task_memory_stays_bounded_as_input_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(vars(large_delivery), "TASK_TEXT_BYTES", 2**17)

    def measure_peak_memory(count: int) -> int:
        path = tmp_path / f"{count}.csv"
        staging = Staging.scratch(spark)
        records = (
            f"chef,{n if n >= count // 2 else ''},{n},a,b,c,d,e,f,g,h,i\n"
            for n in range(count)
        )
        path.write_text("title,pdl_count" + "," * 10 + "\n" + "".join(records))
        _, peak_memory = run_with_peak_memory(
            spark, lambda: large_delivery.import_delivery(str(path), staging, 2**14)
        )
        summary_df = large_delivery.summarise_deliveries(staging.current())
        assert rows(summary_df) == rows([(1, "chef", count // 2, count, count + 9)])
        return peak_memory

    assert measure_peak_memory(180_000) < 2 * measure_peak_memory(30_000)
