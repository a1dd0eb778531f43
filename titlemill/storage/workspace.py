"""Shared scratch space that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from titlemill.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders created by ``materialise`` in this process. Nothing else is ever deleted.
_materialised_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_block")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. Only local-mode sessions may fall back to local disk."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="titlemill-"))
    return sc.getCheckpointDir()


def generate_unique_name(label: str) -> str:
    """Return the label with a random suffix that makes it unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def generate_temp_path(spark: SparkSession, label: str) -> str:
    """Return an unused folder path in the shared scratch space."""
    return f"{get_shared_folder(spark)}/{generate_unique_name(label)}"


def materialise(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write a DataFrame to the shared scratch space and read it back.

    The result is computed once however often it is used, survives executor loss, and has
    a known size, which Spark uses to decide whether to broadcast it.
    """
    spark = rows.sparkSession
    path = generate_temp_path(spark, label)
    rows.write.parquet(path)
    materialised = spark.read.schema(rows.schema).parquet(files.escape_glob(path))
    _materialised_paths[materialised] = path
    _scoped_paths.get([]).append(path)
    return materialised


def observe_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an ``Observation`` of the named aggregates, which are collected when it is written."""
    observation = Observation()
    metric_columns = (F.expr(f"{expr} AS {name}") for name, expr in metrics.items())
    return rows.observe(observation, *metric_columns), observation


def materialise_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise a DataFrame and return it with the values collected by ``observe_metrics``."""
    observed, observation = observe_metrics(rows, **metrics)
    return materialise(observed), observation.get


def delete_materialised(df: DataFrame) -> None:
    """Delete the files backing a result of ``materialise``. It must not be read afterwards."""
    _delete_temp_folder(df.sparkSession, _materialised_paths.pop(df))


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialised in the block on exit. Intended for jobs that publish their output."""
    temp_paths: list[str] = []
    token = _scoped_paths.set(temp_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in temp_paths:
            _delete_temp_folder(spark, path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each job in the block when that job ends.

    They would otherwise stay on the executors' disks until garbage collection finds them unused.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def only_result_kept(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to materialise its result and clean up its intermediate data and shuffle files."""

    @wraps(job)
    def wrapper(rows: DataFrame, /, *args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with temporary_steps(rows.sparkSession), short_lived_shuffles(
            rows.sparkSession
        ):
            return outer_context.run(materialise, job(rows, *args, **kwargs), "result")

    return wrapper


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently to make use of idle task slots."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        targets = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def _delete_temp_folder(spark: SparkSession, temp_path: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, temp_path)
    fs.delete(hadoop_path, True)
