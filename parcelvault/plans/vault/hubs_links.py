"""Idempotent jobs that each load one reference table, hub or link."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.dates import calendar_columns, date_from_key
from parcelvault.functions.frames import union_all
from parcelvault.model import vault as model
from parcelvault.model.vault import Entity
from parcelvault.model.vault_types import Hub
from parcelvault.operators.hubs_links import (
    LOAD_METADATA_COLUMNS,
    get_first_seen_records,
    build_hub_rows,
)
from parcelvault.operators.loaders import load, load_snapshot
from parcelvault.plans.staging import stage_feed, stage_star, with_hex_hashes
from parcelvault.plans.vault.loading import load_from_feed
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.warehouse import Warehouse


def build_ref_date_rows(shipments_df: DataFrame) -> DataFrame:
    """Build a date reference row for each distinct, valid ship or delivery date key."""
    date_key_col = F.explode(F.array("ship_date_key", "delivery_date_key")).alias(
        "date_key"
    )
    return (
        get_first_seen_records(
            shipments_df.select(date_key_col, *LOAD_METADATA_COLUMNS), ["date_key"]
        )
        .withColumn("full_date", date_from_key(F.col("date_key")))
        .dropna(subset="full_date")
        .withColumns(calendar_columns(F.col("full_date")))
    )


def ref_date_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extend the stored calendar with new dates from the shipment feed and return those rows."""
    inputs = Inputs(spark, data_dir)
    vault = Warehouse(spark, target)
    load_snapshot(vault, model.REF_DATE, stage_star(inputs, model.DAY))
    dates_df = build_ref_date_rows(inputs.read(model.SHIPMENT.feed))
    return vault.table(model.REF_DATE.table).insert_new(dates_df).rows


def _load_hub(inputs: Inputs, vault: Warehouse, hub: Hub, entity: Entity) -> DataFrame:
    load(
        vault, hub, union_all([stage_star(inputs, entity), stage_feed(inputs, entity)])
    )
    return with_hex_hashes(vault.table(hub.table).read())


def hub_shipment_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the shipment hub with the earliest record per tracking number in the fact and feed."""
    inputs = Inputs(spark, data_dir)
    vault = Warehouse(spark, target)
    return _load_hub(inputs, vault, model.HUB_SHIPMENT, model.SHIPMENT)


def hub_address_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the address hub with the earliest record per business key in the dimension and feed."""
    inputs = Inputs(spark, data_dir)
    vault = Warehouse(spark, target)
    return _load_hub(inputs, vault, model.HUB_ADDRESS, model.ADDRESS)


def hub_customer_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the customer hub from the dimension, then the feed; return the rows the feed added."""
    inputs = Inputs(spark, data_dir)
    vault = Warehouse(spark, target)
    hub = model.HUB_CUSTOMER
    load(vault, hub, stage_star(inputs, model.CUSTOMER))
    inserted = vault.table(hub.table).insert_new(
        build_hub_rows(stage_feed(inputs, model.CUSTOMER), hub)
    )
    return with_hex_hashes(inserted.rows)


def lnk_shipment_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the link between shipments and their customers, carrier, service, package and addresses."""
    return load_from_feed(spark, data_dir, target, model.LNK_SHIPMENT)


def lnk_customer_address_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the link between customers and the addresses they sent from or received at."""
    return load_from_feed(spark, data_dir, target, model.LNK_CUSTOMER_ADDRESS)


def lnk_carrier_service_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the link between carriers and services that appear together on a shipment."""
    return load_from_feed(spark, data_dir, target, model.LNK_CARRIER_SERVICE)


def lnk_shipment_status_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the link between each shipment and every status it has had."""
    return load_from_feed(spark, data_dir, target, model.LNK_SHIPMENT_STATUS)
