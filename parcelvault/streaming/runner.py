"""Run streaming queries that write to a warehouse through ``foreachBatch``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from parcelvault.model.tables import TableSpec
from parcelvault.sources import files
from parcelvault.sources.scratch import temporary_pins
from parcelvault.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and compaction settings for a stream.

    ``interval`` is a processing-time trigger, such as ``"15 minutes"``. If it is unset, the stream
    stops after processing all available data. A table with more than ``max_fragments`` live
    commits is compacted before the next micro-batch.
    """

    max_files_per_batch: int = 1000
    interval: str | None = None
    max_fragments: int = 96


DEFAULT_STREAM_OPTIONS = StreamOptions()


def run_stream(
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Warehouse, DataFrame], object],
    output_specs: Sequence[TableSpec],
    warehouse: Warehouse,
    options: StreamOptions,
    initial_load: Callable[[], object] | None = None,
) -> None:
    """Call ``process_batch``, which writes to the ``output_specs`` tables, on each new micro-batch.

    The checkpoint is stored in the warehouse under ``name``, so later runs resume from it.
    After an interruption, Spark replays the unfinished batch. ``process_batch`` then receives a
    warehouse with the same label as before, so tables can detect writes already committed.

    If any output table has been recreated, the stream restarts with a new checkpoint name.
    ``initial_load`` is called whenever the stream starts without a checkpoint.
    """
    if generation := sum(warehouse.table(spec).generation() for spec in output_specs):
        name = f"{name}_{generation}"
    checkpoint_path = f"{warehouse.folder}/_streams/{name}"
    if initial_load and not files.exists(warehouse.spark, checkpoint_path):
        initial_load()

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_warehouse = Warehouse(
            warehouse.spark, warehouse.folder, label=f"{name}.{batch_id}"
        )
        for spec in output_specs:
            if not batch_warehouse.table(spec).has_label():
                warehouse.table(spec).compact(options.max_fragments)
        with temporary_pins(warehouse.spark):
            process_batch(batch_warehouse, batch_df)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
