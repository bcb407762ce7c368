"""Upsert the change feeds into the star schema, which keeps only each record's current state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.dates import event_time
from parcelvault.functions.frames import max_row_per_key, union_all
from parcelvault.model.feeds import CUSTOMER_UPDATES, SHIPMENT_UPDATES
from parcelvault.model.star import CUSTOMER_ATTRIBUTES, DIM_CUSTOMER, FACT_SHIPMENTS
from parcelvault.model.tables import Field, names, rejects_table
from parcelvault.model.vault import CUSTOMER
from parcelvault.model.vault_types import BUSINESS_KEY
from parcelvault.operators.constraints import (
    constraint_violation,
    format_reject_reason,
    null_checks,
)
from parcelvault.operators.joins import lookup
from parcelvault.operators.ordering import add_row_numbers
from parcelvault.operators.upserts import upsert_latest
from parcelvault.plans.staging import EVENT_ORDER, stage_rows, stage_feed
from parcelvault.session import run_concurrently
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.warehouse import Table, Warehouse

# Each fact row records the update it came from, so that an older update arriving in a later batch
# cannot overwrite it. Both version columns are null for rows that have never been updated.
VERSIONED_FACT = FACT_SHIPMENTS.extended(
    Field("event_time", "timestamp_ntz", nullable=True),
    Field("update_id", "bigint", nullable=True),
)
MERGED_CUSTOMERS = DIM_CUSTOMER.extended(Field("action", "string"))

REJECTED_SHIPMENT_UPDATES = rejects_table("rejected_shipment_updates", SHIPMENT_UPDATES)
REJECTED_CUSTOMER_UPDATES = rejects_table("rejected_customer_updates", CUSTOMER_UPDATES)


def _store_rejects(table: Table, updates_df: DataFrame, reject_reason: Column) -> None:
    rejected_df = updates_df.withColumn("reject_reason", reject_reason).dropna(
        subset="reject_reason"
    )
    table.insert_new(rejected_df.select(table.spec.columns).distinct())


def fact_shipments_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the shipment feed into the fact table, keeping the latest full row by event time.

    If the target has no fact table yet, it is initialized from the input fact table. Subsequent
    runs write only changed rows.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, target)
    fact_table = warehouse.table(VERSIONED_FACT)
    reject_table = warehouse.table(REJECTED_SHIPMENT_UPDATES)
    updates_df = inputs.read(SHIPMENT_UPDATES)
    reject_reason = constraint_violation(FACT_SHIPMENTS.fields)

    source_df = updates_df.where(reject_reason.isNull()).withColumn(
        "event_time", event_time()
    )
    if not fact_table.exists():
        source_df = union_all([source_df, inputs.read(FACT_SHIPMENTS)])
    run_concurrently(
        spark,
        [
            lambda: upsert_latest(
                fact_table, source_df.select(VERSIONED_FACT.columns), EVENT_ORDER
            ),
            lambda: _store_rejects(reject_table, updates_df, reject_reason),
        ],
    )
    return fact_table.read().select(FACT_SHIPMENTS.columns)


def merge_customers(dimension_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge staged updates into the dimension, recording the ``action`` taken for each row.

    Existing rows keep their surrogate key and original ``customer_id`` formatting. New customers
    get sequential keys after the current maximum, in customer ID order.
    """
    attributes = F.struct(*names(CUSTOMER_ATTRIBUTES))
    timestamped_df = updates_df.withColumn("event_time", event_time())
    latest_df = max_row_per_key(timestamped_df, [BUSINESS_KEY], EVENT_ORDER)
    changes_df = latest_df.select(BUSINESS_KEY, attributes.alias("changed"))
    current_df = stage_rows(dimension_df, CUSTOMER)

    existing_df = lookup(current_df, changes_df, BUSINESS_KEY).select(
        "customer_key",
        "customer_id",
        F.coalesce("changed", attributes).alias("attributes"),
        F.when(F.col("changed").isNull(), "keep").otherwise("update").alias("action"),
    )
    new_customers_df = changes_df.join(
        current_df.select(BUSINESS_KEY).distinct(), BUSINESS_KEY, "anti"
    )
    max_key = dimension_df.agg(F.coalesce(F.max("customer_key"), F.lit(0))).scalar()
    inserted_df = add_row_numbers(new_customers_df, BUSINESS_KEY, "number").select(
        (max_key + F.col("number")).alias("customer_key"),
        F.col(BUSINESS_KEY).alias("customer_id"),
        F.col("changed").alias("attributes"),
        F.lit("insert").alias("action"),
    )
    return existing_df.union(inserted_df).select(
        "customer_key", "customer_id", "attributes.*", "action"
    )


def dim_customer_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the customer feed into the dimension, preserving existing keys and assigning new ones.

    If the target has no customer dimension yet, it is initialized from the input dimension.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, target)
    dimension_table = warehouse.table(MERGED_CUSTOMERS)
    reject_table = warehouse.table(REJECTED_CUSTOMER_UPDATES)
    dimension_df = (
        dimension_table.read()
        if dimension_table.exists()
        else inputs.distinct(DIM_CUSTOMER)
    )
    updates_df = stage_feed(inputs, CUSTOMER)
    reject_reason = format_reject_reason(
        missing={
            "customer_id": F.isnull(BUSINESS_KEY),
            **null_checks(CUSTOMER_ATTRIBUTES),
        }
    )
    merged_df = merge_customers(dimension_df, updates_df.where(reject_reason.isNull()))
    run_concurrently(
        spark,
        [
            lambda: dimension_table.replace(merged_df),
            lambda: _store_rejects(reject_table, updates_df, reject_reason),
        ],
    )
    return dimension_table.read()
