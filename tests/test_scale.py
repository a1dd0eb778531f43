"""How the jobs divide their work when one key holds a third of all rows and nothing fits in a broadcast.

Spark's size limits are lowered so that small tables are planned as large ones would be. What each
task then received is read from the event log.
"""

import json
import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from tests import awkward
from tests.support import QUERIES
from titlemill.plans.analysis.queries import manager_titles
from titlemill.plans.cleaning.queries import clean_titles
from titlemill.plans.intake import importer, profiles
from titlemill.plans.intake.folder import ImportOptions, import_folder
from titlemill.plans.intake.large_delivery import import_delivery
from titlemill.plans.intake.staging import Staging
from titlemill.plans.warehouse.queries import partitioned_warehouse
from titlemill.sources import datasets
from titlemill.storage.workspace import generate_temp_path

ROWS, TASKS = 12_000, 16
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": TASKS,
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
}


def generate_skewed_tables() -> dict:
    """A third of the rows of each table have one key; where it can, another third is one row's copies."""
    rng = random.Random(1)
    titles = [
        "manager",
        "director",
        *(f"{rng.getrandbits(40):x} clerk" for _ in range(ROWS // 3)),
    ]

    def title(n: int) -> str:
        return rng.choice(titles) if n % 3 else "manager"

    def moment(n: int) -> datetime:
        return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=n)

    def line(n: int) -> tuple:
        return (
            n % 3 and n // 50,
            n,
            moment(n),
            moment(n),
            title(n),
            str(n),
            *rng.sample(titles, 2),
            *[None] * 8,
        )

    def drop(n: int) -> tuple:
        text = f"title,pdl_count,\n{title(n)},1,{title(n)}\n"
        return (n, f"feed.{n % 3 and n}.csv", False, n, moment(n), moment(n), text)

    def child(n: int) -> tuple:
        return (
            (n, "director", titles[n // 3])
            if n % 3 == 1
            else (n, rng.choice(titles), title(n))
        )

    every = range(ROWS)
    drops, copied = list(map(drop, every)), line(1)
    return {
        datasets.TITLE_ROWS: [copied if n % 3 == 1 else line(n) for n in every],
        datasets.DROPPED_FILES: drops,
        datasets.IMPORT_ATTEMPTS: [
            (n, "started", path, at, size, at) for n, path, _, size, at, *_ in drops
        ],
        datasets.STAGED_TITLES: [
            (n, title(n), n // 9, rng.sample(titles, 2)) for n in every
        ],
        datasets.STAGED_TEXT: [(title(n), "1", f"{{{n}}}") for n in every],
        datasets.JOB_TITLES: [(name, ROWS - n) for n, name in enumerate(titles)],
        datasets.RELATED_TITLES: list(map(child, every)),
        datasets.TITLE_LOOKUP: list(enumerate(titles[::2])),
        datasets.BASE_TITLES: [("director", 1)],
        awkward.PART: [(n, title(n), "brand", "type", n) for n in every],
    }


def write_csv_files(spark, data_dir: str) -> str:
    folder = generate_temp_path(spark, "landing")
    cells = datasets.read_table(spark, data_dir, datasets.TITLE_ROWS).select(
        *datasets.TEXT_CELLS[:4]
    )
    cells.toDF("title", "pdl_count", "column_a", "column_b").coalesce(2).write.csv(
        folder, header=True
    )
    return folder


def import_large_files(spark, data_dir: str):
    options = ImportOptions(settle=timedelta(0), archive=True, chunk_bytes=10_000)
    return import_folder(
        write_csv_files(spark, data_dir), Staging.scratch(spark), options
    )


def import_parts(spark, data_dir: str):
    return import_delivery(
        write_csv_files(spark, data_dir), Staging.scratch(spark), chunk_bytes=10_000
    )


JOBS = [*QUERIES, import_large_files, import_parts]


@pytest.fixture(scope="module")
def stages(request, spark, tmp_path_factory):
    """Per selected query its stages, each with its operators and the shuffled rows that its tasks read."""
    data_dir = awkward.write(
        generate_skewed_tables(), tmp_path_factory.mktemp("hot"), files=TASKS
    )
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, str(value))

    def run(query):
        session.sparkContext.setLocalProperty("tested.query", query.__name__)
        query(session, data_dir).write.format("noop").mode("append").save()

    (log,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob("local*")
    start = log.stat().st_size
    selected = {
        item.callspec.params["query"]
        for item in request.session.items
        if "stages" in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        runs = {
            query: pool.submit(run, query)
            for query in reversed(JOBS)
            if query in selected
        }
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()

    by_query = defaultdict(list)
    rows_read = defaultdict(list)
    for event in map(json.loads, log.read_bytes()[start:].split(b"\n")[1:-1]):
        if event["Event"] == "SparkListenerStageSubmitted":
            stage = event["Stage Info"]
            operators = {
                json.loads(rdd["Scope"])["name"]
                for rdd in stage["RDD Info"]
                if "Scope" in rdd
            }
            by_query[event["Properties"].get("tested.query")].append(
                (operators, rows_read[stage["Stage ID"]])
            )
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            rows_read[event["Stage ID"]].append(
                event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )

    def stages_of(query):
        runs[query].result()
        return by_query[query.__name__]

    return stages_of


@pytest.mark.parametrize("query", JOBS)
def test_no_task_gets_a_hot_key_whole_and_no_step_pairs_all_rows(stages, query):
    assert stages(query)
    for operators, rows_read in stages(query):
        assert not operators & {
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        }
        if sum(rows_read) >= ROWS / 3:
            assert (
                max(rows_read) <= sum(rows_read) / 6
            ), f"{sorted(operators)} read {sorted(rows_read)}"


@pytest.mark.parametrize(
    "job", [importer.staged_rows, profiles.header_names, profiles.column_types]
)
def test_the_text_of_a_drop_is_cut_into_records_only_once(
    spark, data_dirs, capsys, job
):
    job(datasets.read_table(spark, data_dirs["small"], datasets.DROPPED_FILES)).explain(
        "formatted"
    )
    assert capsys.readouterr().out.count("regexp_extract_all(file_text") == 1


def test_the_import_shuffles_nothing(spark, data_dirs, capsys):
    importer.staged_rows(
        datasets.read_table(spark, data_dirs["small"], datasets.DROPPED_FILES)
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "in_the_scan"),
    [
        (manager_titles, "EqualTo(related_title,manager)"),
        (clean_titles, "ReadSchema: struct<file_id:bigint,line_no:int,title:string>"),
        (partitioned_warehouse, "PartitionFilters: [shard"),
        (partitioned_warehouse, "In(job_title"),
    ],
)
def test_filters_and_column_lists_reach_the_scan(
    spark, data_dirs, capsys, query, in_the_scan
):
    query(spark, data_dirs["small"]).explain("formatted")
    assert in_the_scan in capsys.readouterr().out
