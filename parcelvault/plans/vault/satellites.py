"""Jobs that each load one satellite. Reruns against the same target are idempotent."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.frames import union_all
from parcelvault.functions.keys import hash_key
from parcelvault.model import vault as model
from parcelvault.model.vault_types import BUSINESS_KEY
from parcelvault.operators.joins import lookup
from parcelvault.operators.satellites import (
    ADDED,
    filter_complete_rows,
    compute_satellite_changes,
    versions,
)
from parcelvault.plans.staging import stage_feed, stage_star, with_hex_hashes
from parcelvault.plans.vault.batches import FeedBatch
from parcelvault.plans.vault.loading import load_batches, load_from_feed
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.warehouse import Warehouse


def sat_shipment_details_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the history of each shipment's weight, value, distance, promised days and flags."""
    return load_from_feed(spark, data_dir, target, model.SAT_SHIPMENT_DETAILS)


def sat_shipment_financials_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the history of each shipment's shipping and insurance costs."""
    return load_from_feed(spark, data_dir, target, model.SAT_SHIPMENT_FINANCIALS)


def sat_shipment_delivery_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the history of each shipment's ship date, delivery date, transit days and attempts."""
    return load_from_feed(spark, data_dir, target, model.SAT_SHIPMENT_DELIVERY)


def sat_customer_details_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the history of each customer's name, type and contact details."""
    return load_from_feed(spark, data_dir, target, model.SAT_CUSTOMER_DETAILS)


def sat_customer_business_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the history of each customer's company, registration date and loyalty tier."""
    return load_from_feed(spark, data_dir, target, model.SAT_CUSTOMER_BUSINESS)


def sat_address_details_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the history of each address's postal details."""
    return load_from_feed(spark, data_dir, target, model.SAT_ADDRESS_DETAILS)


def sat_address_geo_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the history of each address's coordinates, including changes to or from null."""
    return load_from_feed(spark, data_dir, target, model.SAT_ADDRESS_GEO)


def read_status_effectivity(vault: Warehouse) -> DataFrame:
    """Read the status effectivity satellite, adding each row's tracking number and status code."""
    effectivity = model.SAT_SHIPMENT_STATUS_EFF
    join_key, *other_columns = effectivity.table.columns
    link_keys_df = (
        vault.table(effectivity.event_log)
        .read()
        .select(effectivity.link.sources)
        .distinct()
    )
    link_keys_df = link_keys_df.withColumn(
        join_key, hash_key(*effectivity.link.sources)
    )
    return lookup(vault.table(effectivity.table).read(), link_keys_df, join_key).select(
        join_key,
        F.col(BUSINESS_KEY).alias("tracking_number"),
        "status_code",
        *other_columns
    )


def find_late_status_updates(vault: Warehouse) -> DataFrame:
    """Return the status updates that were skipped because a later event was already loaded."""
    return vault.table(model.SAT_SHIPMENT_STATUS_EFF.event_log).read().where("is_late")


def sat_shipment_status_eff_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load shipment status intervals. Each new status opens one and end-dates the previous one.

    Invalid rows go to the feed's rejects table. Use ``find_late_status_updates`` to list
    late-arriving rows that were skipped.
    """
    vault = Warehouse(spark, target)
    batch = FeedBatch.of(Inputs(spark, data_dir), model.SHIPMENT)
    load_batches(vault, [batch], [model.SAT_SHIPMENT_STATUS_EFF])
    return with_hex_hashes(read_status_effectivity(vault))


def split_satellites_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer updates that would add a version to either satellite, without loading.

    The customer dimension is treated as the satellites' initial version, predating the whole feed.
    """
    inputs = Inputs(spark, data_dir)
    dimension_df = stage_star(inputs, model.CUSTOMER, datetime.min).dropna(
        subset=BUSINESS_KEY
    )
    updates_df = stage_feed(inputs, model.CUSTOMER)
    satellites = {
        "details": model.SAT_CUSTOMER_DETAILS,
        "business": model.SAT_CUSTOMER_BUSINESS,
    }
    return union_all(
        compute_satellite_changes(
            filter_complete_rows(updates_df, sat), sat, versions(dimension_df, sat)
        )
        .where(F.col("outcome") == ADDED)
        .select(
            F.lit(name).alias("satellite"),
            F.col(BUSINESS_KEY).alias("customer_id"),
            "load_dts",
            "update_id",
        )
        for name, sat in satellites.items()
    )
