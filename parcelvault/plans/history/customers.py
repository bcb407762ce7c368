"""Customer history, read from a stored ``vault`` if given, otherwise from the change feed."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.frames import min_row_per_key
from parcelvault.model.feeds import SHIPMENT_UPDATES
from parcelvault.model.tables import Field, TableSpec, names
from parcelvault.model.vault import (
    CUSTOMER,
    CUSTOMER_SATELLITES,
    HUB_CUSTOMER,
    SAT_CUSTOMER_BUSINESS,
    SAT_CUSTOMER_DETAILS,
    SENDER,
)
from parcelvault.model.vault_types import BUSINESS_KEY, Satellite
from parcelvault.operators.history import current_rows, merged_history, point_in_time
from parcelvault.operators.ordering import as_of_join
from parcelvault.operators.satellites import filter_complete_rows
from parcelvault.plans.history.origins import History, resolve_history_source
from parcelvault.plans.staging import resolve_business_keys, stage_feed
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.scratch import pin
from parcelvault.sources.warehouse import Warehouse

# Month-end snapshots for 2026, each taken at 00:00 on the first day of the next month.
MONTHLY_SNAPSHOTS = tuple(
    datetime(2026 + month // 12, month % 12 + 1, 1) for month in range(1, 13)
)

_SATELLITES = {"details": SAT_CUSTOMER_DETAILS, "business": SAT_CUSTOMER_BUSINESS}
_ATTRIBUTES = SAT_CUSTOMER_DETAILS.payload + SAT_CUSTOMER_BUSINESS.payload

PIT_CUSTOMER = TableSpec(
    "pit_customer",
    (
        HUB_CUSTOMER.business_key,
        Field("snapshot_dts", "timestamp_ntz"),
        *(
            Field(f"{name}_load_dts", "timestamp_ntz", nullable=True)
            for name in _SATELLITES
        ),
    ),
    primary_key=("customer_id", "snapshot_dts"),
)

DIM_CUSTOMER_HISTORY = TableSpec(
    "dim_customer_history",
    (
        HUB_CUSTOMER.business_key,
        Field("valid_from", "timestamp_ntz"),
        Field("valid_to", "timestamp_ntz", nullable=True),
        Field("is_current", "boolean"),
        *(replace(field, nullable=True) for field in _ATTRIBUTES),
    ),
    primary_key=("customer_id", "valid_from"),
)


def _read_satellite_versions(
    history: History, since: date | None = None
) -> dict[Satellite, DataFrame]:
    """Read the versions of both satellites, with the business key renamed to ``customer_id``."""
    return {
        satellite: history.versions(satellite, since).withColumnRenamed(
            BUSINESS_KEY, "customer_id"
        )
        for satellite in CUSTOMER_SATELLITES
    }


def customer_current(
    spark: SparkSession, data_dir: str, vault: str | None = None
) -> DataFrame:
    """Return each customer with the current version and load timestamp of both satellites."""
    history = resolve_history_source(spark, data_dir, vault)
    customers = history.hub(HUB_CUSTOMER).select("customer_id")
    versions = _read_satellite_versions(history, since=date.max)
    for name, satellite in _SATELLITES.items():
        current_df = current_rows(versions[satellite]).select(
            "customer_id",
            *names(satellite.payload),
            F.col("load_dts").alias(f"{name}_since"),
        )
        customers = customers.join(current_df, "customer_id", "left")
    return customers.select(
        "customer_id", *names(_ATTRIBUTES), "details_since", "business_since"
    )


def customer_point_in_time(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    snapshots: Sequence[datetime] = MONTHLY_SNAPSHOTS,
    vault: str | None = None,
) -> DataFrame:
    """Write a point-in-time (PIT) table of the customer satellite versions at each snapshot."""
    history = resolve_history_source(spark, data_dir, vault)
    versions = _read_satellite_versions(history)
    versions_by_column = {
        f"{name}_load_dts": versions[sat] for name, sat in _SATELLITES.items()
    }
    pit_df = point_in_time(
        history.hub(HUB_CUSTOMER), versions_by_column, "customer_id", snapshots
    )
    return Warehouse(spark, target).table(PIT_CUSTOMER).replace(pit_df).rows


def dim_customer_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    vault: str | None = None,
) -> DataFrame:
    """Write an SCD Type 2 customer dimension by merging the history of both satellites."""
    history = resolve_history_source(spark, data_dir, vault)
    dim_df = merged_history(
        _read_satellite_versions(history), "customer_id", history.hot_keys(HUB_CUSTOMER)
    )
    return Warehouse(spark, target).table(DIM_CUSTOMER_HISTORY).replace(dim_df).rows


def sender_tier_at_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shipment to its sender's loyalty tier as of the shipment's first load."""
    inputs = Inputs(spark, data_dir)
    updates = inputs.read(SHIPMENT_UPDATES).dropna(subset="shipment_key")
    first_updates = min_row_per_key(
        updates, ["shipment_key"], ["load_dts", "update_id"]
    )
    shipments = resolve_business_keys(first_updates, inputs, [SENDER]).select(
        "shipment_key", F.col("load_dts").alias("first_load_dts"), "sender_id"
    )
    tiers = filter_complete_rows(
        stage_feed(inputs, CUSTOMER), SAT_CUSTOMER_BUSINESS
    ).select(
        F.col(BUSINESS_KEY).alias("sender_id"), "load_dts", "update_id", "loyalty_tier"
    )
    return as_of_join(
        pin(shipments),
        tiers,
        "sender_id",
        "first_load_dts",
        "shipment_key",
        prefer=["update_id"],
    )
