"""Staging-only jobs for inspecting keys and hash diffs before a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.keys import to_hex, business_key, hash_diff, hash_key
from parcelvault.model.feeds import ADDRESS_UPDATES, CUSTOMER_UPDATES
from parcelvault.model.star import CUSTOMER_ATTRIBUTES, FACT_SHIPMENTS
from parcelvault.model.tables import names
from parcelvault.model.vault import (
    ADDRESS,
    ROLES,
    SAT_CUSTOMER_BUSINESS,
    SAT_CUSTOMER_DETAILS,
)
from parcelvault.model.vault_types import BUSINESS_KEY
from parcelvault.operators.constraints import any_violation
from parcelvault.operators.hubs_links import LOAD_METADATA_COLUMNS
from parcelvault.plans.staging import (
    resolve_business_keys,
    stage_rows,
    with_decoded_dates,
)
from parcelvault.sources.inputs import Inputs


def address_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the composite business key and hash key for each address update."""
    updates_df = Inputs(spark, data_dir).distinct(
        ADDRESS_UPDATES, *ADDRESS.key_columns, *LOAD_METADATA_COLUMNS
    )
    return stage_rows(updates_df, ADDRESS).select(
        "update_id",
        F.col(BUSINESS_KEY).alias("address_bk"),
        to_hex(hash_key(BUSINESS_KEY)).alias("hub_address_hk"),
        *LOAD_METADATA_COLUMNS,
    )


def customer_hash_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hash diffs of both satellite payloads for each customer update."""
    updates_df = Inputs(spark, data_dir).distinct(
        CUSTOMER_UPDATES, *names(CUSTOMER_ATTRIBUTES)
    )
    return updates_df.select(
        "update_id",
        to_hex(hash_diff(SAT_CUSTOMER_DETAILS.payload)).alias("details_diff"),
        to_hex(hash_diff(SAT_CUSTOMER_BUSINESS.payload)).alias("business_diff"),
    )


def shipment_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the fact table's surrogate keys to business keys and count unresolved keys per row."""
    inputs = Inputs(spark, data_dir)
    fact_df = inputs.distinct(
        FACT_SHIPMENTS, "tracking_number", *(role.surrogate for role in ROLES)
    )
    key_columns = ["tracking_number", *(role.name for role in ROLES)]
    return (
        resolve_business_keys(fact_df, inputs)
        .withColumn("tracking_number", business_key("tracking_number"))
        .select("shipment_key", *key_columns)
        .withColumn("unresolved", sum(F.isnull(key).cast("int") for key in key_columns))
    )


def shipment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the fact table's date keys and flag shipments with a key that is not a valid date."""
    fact_df = Inputs(spark, data_dir).distinct(
        FACT_SHIPMENTS, "ship_date_key", "delivery_date_key"
    )
    date_columns = ("ship_date", "delivery_date")
    has_bad_key = any_violation(
        F.isnotnull(f"{column}_key") & F.isnull(column) for column in date_columns
    )
    return with_decoded_dates(fact_df).select(
        "shipment_key", *date_columns, has_bad_key.alias("has_bad_key")
    )
