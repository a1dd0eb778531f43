"""Import files as they arrive."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from titlemill.operators.tuning import repartition_small_scan
from titlemill.plans.intake.drain import files_to_clear
from titlemill.plans.intake.folder import ImportOptions, import_folder
from titlemill.plans.intake.importer import stage_drops
from titlemill.plans.intake.staging import Staging
from titlemill.plans.warehouse.increments import load_new_drops
from titlemill.plans.warehouse.model import Warehouse
from titlemill.storage.tables import Change
from titlemill.storage.workspace import generate_temp_path
from titlemill.streaming.runner import start_job, trigger

WATCH_INTERVAL = timedelta(seconds=5)


def import_arriving_drops(
    drops_df: DataFrame, staging: Staging, interval: timedelta | None = None
) -> StreamingQuery:
    """Import each file drop in a stream exactly once. Failed files are logged without stopping the query."""

    def stage_batch(batch_df: DataFrame, transaction: Change) -> None:
        stage_drops(repartition_small_scan(batch_df, "drop_id"), transaction)

    return start_job("import", drops_df, staging, stage_batch, interval)


def watch_folder(
    folder: str,
    staging: Staging,
    options: ImportOptions = ImportOptions(),
    interval: timedelta = WATCH_INTERVAL,
    on_handled: Callable[[DataFrame], None] | None = None,
    on_clearable: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Poll a folder non-recursively and import each CSV file exactly once, after it stops changing.

    Spark's file source tracks files by path, so it would miss a file redelivered to the same path and
    could not revisit one that was still being written. This stream therefore acts only as a timer: each
    trigger runs ``import_folder``, whose import log prevents data loss and duplicates across restarts.

    The job works on copies, deletes them after processing, and never deletes a supplier's file.
    ``on_handled`` receives each poll's log rows once they are committed. ``on_clearable`` requires
    archiving and receives the files that the folder's owner can safely delete. It is also called after
    a restart, so no notification is lost if the job stops.
    """
    if on_clearable and not options.archive:
        raise ValueError("Only archived files are offered for clearing.")

    def poll_folder(_: DataFrame, batch_id: int) -> None:
        import_log_df = import_folder(folder, staging, options)
        has_new_entries = not import_log_df.isEmpty()
        if on_handled and has_new_entries:
            on_handled(import_log_df)
        if on_clearable and (has_new_entries or batch_id == 0):
            on_clearable(files_to_clear(folder, staging))

    timer_df = staging.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    writer = timer_df.writeStream.foreachBatch(poll_folder).trigger(**trigger(interval))
    return writer.start(checkpointLocation=generate_temp_path(staging.spark, "watch"))


def watch_and_load(
    folder: str,
    staging: Staging,
    warehouse: Warehouse,
    options: ImportOptions = ImportOptions(),
    interval: timedelta = WATCH_INTERVAL,
) -> StreamingQuery:
    """Run ``watch_folder`` and load each import into the warehouse.

    A catch-up load runs first, in case a previous run stopped between an import and its load.
    """
    load_new_drops(staging, warehouse)
    return watch_folder(
        folder, staging, options, interval, lambda _: load_new_drops(staging, warehouse)
    )
