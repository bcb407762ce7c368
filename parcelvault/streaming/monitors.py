"""Streaming jobs that maintain monitoring metrics for the shipment feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.dates import event_time
from parcelvault.model.feeds import SHIPMENT_UPDATES
from parcelvault.model.star import (
    CODE_DIMENSIONS,
    DIM_ADDRESS,
    DIM_CUSTOMER,
    DIM_STATUS,
    FACT_SHIPMENTS,
)
from parcelvault.model.tables import Field, TableSpec, keyed_table, seen_ids_table
from parcelvault.operators.constraints import any_violation
from parcelvault.operators.key_audits import flag_orphans, orphan_flag
from parcelvault.operators.upserts import (
    upsert_distinct_aggregates,
    upsert_latest,
    upsert_aggregates,
)
from parcelvault.plans.staging import dimensions_for, extract_status_events
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.warehouse import Warehouse
from parcelvault.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_stream,
)

CURRENT_STATUS = keyed_table(
    "current_status",
    FACT_SHIPMENTS.field("tracking_number"),
    *DIM_STATUS.pick("status_code", "is_terminal"),
    Field("status_at", "timestamp_ntz"),
    Field("update_id", "bigint"),
)

STATUS_COUNTS = TableSpec(
    "status_counts",
    (
        Field("event_date", "date"),
        *FACT_SHIPMENTS.pick("carrier_key", "status_key"),
        Field("updates", "bigint"),
        Field("loaded_later", "bigint"),
    ),
    primary_key=("event_date", "carrier_key", "status_key"),
)
COUNTED_UPDATES = seen_ids_table("counted_updates", Field("update_id", "bigint"))

_CHECKED_DIMENSIONS = (DIM_ADDRESS, DIM_CUSTOMER, *CODE_DIMENSIONS)

# Maps each orphan count column to the foreign keys it covers.
_ORPHAN_KINDS = {
    "orphan_addresses": FACT_SHIPMENTS.references_to(DIM_ADDRESS),
    "orphan_customers": FACT_SHIPMENTS.references_to(DIM_CUSTOMER),
    "orphan_codes": FACT_SHIPMENTS.references_to(*CODE_DIMENSIONS),
    "orphan_rows": FACT_SHIPMENTS.references_to(*_CHECKED_DIMENSIONS),
}
_ORPHAN_TOTALS = ("row_count", *_ORPHAN_KINDS)

ORPHAN_COUNTS = TableSpec(
    "orphan_counts",
    (
        Field("load_date", "date"),
        SHIPMENT_UPDATES.field("record_source"),
        *(Field(name, "bigint") for name in _ORPHAN_TOTALS),
    ),
    primary_key=("load_date", "record_source"),
)


def stream_current_status(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert each shipment's latest status. Late-arriving rows never overwrite a newer status."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, target)

    def process_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        events_df = extract_status_events(batch_df, inputs).withColumnRenamed(
            "event_time", "status_at"
        )
        status_df = events_df.select(CURRENT_STATUS.columns)
        upsert_latest(
            batch_warehouse.table(CURRENT_STATUS), status_df, ["status_at", "update_id"]
        )

    updates_df = inputs.stream(SHIPMENT_UPDATES, pace.max_files_per_batch).select(
        "update_id", "load_dts", "changed_at", "tracking_number", "status_key"
    )
    run_stream(
        "current_status", updates_df, process_batch, [CURRENT_STATUS], warehouse, pace
    )
    return warehouse.table(CURRENT_STATUS).read()


def stream_status_counts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Count shipment updates by event date, carrier and status, deduplicating redelivered rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, target)

    def process_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        counts_table = batch_warehouse.table(STATUS_COUNTS)
        seen_ids = batch_warehouse.table(COUNTED_UPDATES)
        upsert_distinct_aggregates(
            counts_table, batch_df, {"updates": F.sum, "loaded_later": F.sum}, seen_ids
        )

    load_date = F.col("load_dts").cast("date")
    event_date = event_time().cast("date")
    updates_df = inputs.stream(SHIPMENT_UPDATES, pace.max_files_per_batch).select(
        "update_id",
        load_date.alias("load_date"),
        event_date.alias("event_date"),
        *(
            F.coalesce(key, F.lit(-1)).alias(key)
            for key in ("carrier_key", "status_key")
        ),
        F.lit(1).alias("updates"),
        (load_date > event_date).cast("int").alias("loaded_later"),
    )
    run_stream(
        "status_counts",
        updates_df,
        process_batch,
        [STATUS_COUNTS, COUNTED_UPDATES],
        warehouse,
        pace,
    )
    return warehouse.table(STATUS_COUNTS).read()


def _compute_orphan_tallies(updates_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Return row and orphan counts per distinct row, aggregating duplicates before the joins."""
    distinct_df = updates_df.groupBy(updates_df.columns).agg(
        F.count("*").alias("row_count")
    )
    dimensions = inputs.read_all(_CHECKED_DIMENSIONS)
    flagged_df = flag_orphans(distinct_df, _ORPHAN_KINDS["orphan_rows"], dimensions)
    count_exprs = {
        kind: any_violation(F.col(orphan_flag(fk)) for fk in foreign_keys).cast("int")
        * F.col("row_count")
        for kind, foreign_keys in _ORPHAN_KINDS.items()
    }
    return flagged_df.withColumns(count_exprs)


def stream_orphan_monitor(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Count incoming shipment rows with orphaned foreign keys, by load date and record source."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, target)

    def process_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        aggregations = dict.fromkeys(_ORPHAN_TOTALS, F.sum)
        with dimensions_for(batch_df, inputs) as dimensions:
            upsert_aggregates(
                batch_warehouse.table(ORPHAN_COUNTS),
                _compute_orphan_tallies(batch_df, dimensions),
                aggregations,
            )

    updates_df = inputs.stream(SHIPMENT_UPDATES, pace.max_files_per_batch).select(
        F.col("load_dts").cast("date").alias("load_date"),
        "record_source",
        *(fk.column for fk in _ORPHAN_KINDS["orphan_rows"]),
    )
    run_stream(
        "orphan_counts", updates_df, process_batch, [ORPHAN_COUNTS], warehouse, pace
    )
    return warehouse.table(ORPHAN_COUNTS).read()
