"""Write a stream to a set of tables with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from titlemill.storage.tables import Change, TableSet
from titlemill.storage.workspace import temporary_steps

# Keyed state grows with the data, so store it off-heap in RocksDB unless the session overrides this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_job(
    name: str,
    stream_df: DataFrame,
    tables: TableSet,
    write_batch: Callable[[DataFrame, Change], None],
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch of new or updated rows and commits the result.

    The batch ID is committed with the data, so a batch replayed after a restart is not written
    twice. Streaming state is saved while a batch is computed, so for stateful streams
    ``write_batch`` must read the whole batch exactly once. Without an ``interval``, the query
    processes all available data and stops.
    """
    batch_id_key = f"last batch of {name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        transaction = tables.begin()
        last_committed_id = transaction.marks.get(batch_id_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"The tables hold batch {last_committed_id} of {name}, but its checkpoint is at {batch_id}."
            )
        if batch_id == last_committed_id:
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_steps(tables.spark):
            write_batch(batch_df, transaction)
        transaction.marks[batch_id_key] = batch_id
        transaction.publish()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger(interval))
    )
    with _temporary_conf_defaults(stream_df.sparkSession, _STATE_STORE_SETTINGS):
        return writer.start(checkpointLocation=f"{tables.folder}/streams/{name}")


def trigger(interval: timedelta | None) -> dict[str, object]:
    """Return trigger arguments: ``processingTime`` if an interval is given, otherwise ``availableNow``."""
    if interval is None:
        return {"availableNow": True}
    return {"processingTime": f"{interval // timedelta(milliseconds=1)} milliseconds"}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query started in this context keeps its own copy."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
