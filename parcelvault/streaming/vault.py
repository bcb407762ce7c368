"""Streaming jobs that incrementally load a Data Vault hub, link and satellite."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.model.bookkeeping import (
    CUSTOMER_ADDRESSES,
    RECEIVED_CUSTOMER_BUSINESS,
    vault_rejects,
)
from parcelvault.model.feeds import CUSTOMER_UPDATES, SHIPMENT_UPDATES
from parcelvault.model.tables import names
from parcelvault.model.vault import (
    CUSTOMER,
    HUB_CUSTOMER,
    HUB_SHIPMENT,
    SAT_CUSTOMER_BUSINESS,
    SHIPMENT,
)
from parcelvault.model.vault_types import BUSINESS_KEY
from parcelvault.operators.backfill import backfill_corrections
from parcelvault.operators.hubs_links import LOAD_METADATA_COLUMNS
from parcelvault.operators.joins import lookup
from parcelvault.operators.loaders import load
from parcelvault.operators.satellites import filter_complete_rows
from parcelvault.operators.upserts import upsert_aggregates
from parcelvault.plans.staging import (
    CUSTOMER_ADDRESS_ROLES,
    extract_customer_address_pairs,
    dimensions_for,
    resolve_business_keys,
    stage_rows,
    stage_star,
    with_hex_hashes,
)
from parcelvault.plans.vault.batches import FeedBatch
from parcelvault.plans.vault.rejects import keep_faulty_rows
from parcelvault.session import run_concurrently
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.warehouse import Warehouse
from parcelvault.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_stream,
)


def stream_hub_shipment(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Insert each new tracking number into the shipment hub once; return the rows the feed added.

    The hub is seeded with the fact table's tracking numbers before the first micro-batch.
    """
    inputs = Inputs(spark, data_dir)
    vault = Warehouse(spark, target)
    hub = vault.table(HUB_SHIPMENT.table)
    fact_df = stage_star(inputs, SHIPMENT)
    initial_load = partial(load, vault, HUB_SHIPMENT, fact_df)

    def process_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        load(batch_warehouse, HUB_SHIPMENT, batch_df)

    updates_df = stage_rows(
        inputs.stream(SHIPMENT_UPDATES, pace.max_files_per_batch), SHIPMENT
    )
    keys_df = updates_df.select(BUSINESS_KEY, *LOAD_METADATA_COLUMNS)
    run_stream(
        "hub_shipment", keys_df, process_batch, [hub.spec], vault, pace, initial_load
    )

    initial_keys_df = fact_df.select(
        F.col(BUSINESS_KEY).alias("tracking_number")
    ).distinct()
    inserted_df = hub.read().join(initial_keys_df, "tracking_number", "anti")
    return with_hex_hashes(inserted_df.select(hub.spec.columns))


def stream_customer_address_link(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert the shipment feed's customer-address pairs with first and last seen timestamps."""
    inputs = Inputs(spark, data_dir)
    vault = Warehouse(spark, target)

    def process_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        aggregated_df = batch_df.groupBy(
            [role.surrogate for role in CUSTOMER_ADDRESS_ROLES]
        ).agg(
            F.min("load_dts").alias("first_seen"), F.max("load_dts").alias("last_seen")
        )
        with dimensions_for(batch_df, inputs, CUSTOMER_ADDRESS_ROLES) as dimensions:
            upsert_aggregates(
                batch_warehouse.table(CUSTOMER_ADDRESSES),
                resolve_business_keys(
                    aggregated_df, dimensions, CUSTOMER_ADDRESS_ROLES, "inner"
                ),
                {"first_seen": F.min, "last_seen": F.max},
            )

    updates_df = inputs.stream(SHIPMENT_UPDATES, pace.max_files_per_batch)
    pairs_df = extract_customer_address_pairs(updates_df, "load_dts")
    run_stream(
        "customer_addresses", pairs_df, process_batch, [CUSTOMER_ADDRESSES], vault, pace
    )
    return vault.table(CUSTOMER_ADDRESSES).read()


def _update_satellite_history(vault: Warehouse, valid_df: DataFrame) -> None:
    """Merge a batch into the satellite history, backfilling rows however late they arrive."""
    received_table = vault.table(RECEIVED_CUSTOMER_BUSINESS)
    received_table.insert_new(valid_df.select(received_table.spec.columns).distinct())
    satellite_table = vault.table(SAT_CUSTOMER_BUSINESS.table)
    keys_df = valid_df.select(BUSINESS_KEY).distinct()
    with (
        received_table.counterparts(keys_df, [BUSINESS_KEY]) as (keys_df, history_df),
        backfill_corrections(
            satellite_table, SAT_CUSTOMER_BUSINESS, history_df, keys_df
        ) as changes_df,
    ):
        satellite_table.merge(changes_df)


def stream_customer_satellite(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Track customer company, registration date and tier history, handling out-of-order rows."""
    inputs = Inputs(spark, data_dir)
    vault = Warehouse(spark, target)
    satellite = SAT_CUSTOMER_BUSINESS
    hub_spec = HUB_CUSTOMER.table

    def process_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        batch = FeedBatch(
            inputs, CUSTOMER, CUSTOMER_UPDATES, stage_rows(batch_df, CUSTOMER)
        )
        write_tasks = [
            lambda: _update_satellite_history(
                batch_warehouse, filter_complete_rows(batch.rows, satellite)
            ),
            lambda: load(batch_warehouse, HUB_CUSTOMER, batch.rows),
            lambda: keep_faulty_rows(batch_warehouse, batch, [satellite]),
        ]
        run_concurrently(spark, write_tasks)

    updates_df = inputs.stream(CUSTOMER_UPDATES, pace.max_files_per_batch)
    output_specs = [
        satellite.table,
        hub_spec,
        RECEIVED_CUSTOMER_BUSINESS,
        vault_rejects(CUSTOMER_UPDATES),
    ]
    run_stream(
        "customer_business", updates_df, process_batch, output_specs, vault, pace
    )

    customer_ids_df = vault.table(hub_spec).read().select(hub_spec.key, "customer_id")
    return lookup(
        vault.table(satellite.table).read(), customer_ids_df, hub_spec.key
    ).select(
        "customer_id",
        "load_dts",
        "load_end_dts",
        "record_source",
        *names(satellite.payload),
    )
