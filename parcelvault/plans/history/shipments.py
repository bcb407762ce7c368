"""Shipment history jobs: current parties, point-in-time costs and cost restatements.

Each job reads the stored ``vault`` if one is given, and otherwise reads the shipment feed directly.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.dates import month_start
from parcelvault.functions.tariff import to_money
from parcelvault.model.tables import names
from parcelvault.model.vault import LNK_SHIPMENT, PARTY_ROLES, SAT_SHIPMENT_FINANCIALS
from parcelvault.model.vault_types import BUSINESS_KEY
from parcelvault.operators.history import LOAD_TIME, as_of
from parcelvault.operators.timeline import aggregate_over_key, lag_value
from parcelvault.plans.history.origins import resolve_history_source


def shipment_current_link(
    spark: SparkSession, data_dir: str, vault: str | None = None
) -> DataFrame:
    """Return each shipment's current parties from its most recently inserted link row.

    Links have no end dates and cannot record a return to an earlier combination, so the carrier
    sequence A, B, A resolves to B.
    """
    party_columns = [role.name for role in PARTY_ROLES]
    link_df = resolve_history_source(spark, data_dir, vault).link(LNK_SHIPMENT)
    latest = F.max(F.struct("load_dts", *party_columns))
    return link_df.groupBy(F.col(BUSINESS_KEY).alias("tracking_number")).agg(
        *(latest[name].alias(name) for name in [*party_columns, "load_dts"]),
        F.count("*").alias("link_count"),
        # The collected set is bounded by the size of the carrier dimension.
        F.size(F.collect_set("carrier_code")).cast("bigint").alias("carrier_count"),
    )


def financials_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2026, 7, 1),
    vault: str | None = None,
) -> DataFrame:
    """Return each shipment's costs as recorded in the vault at a given load timestamp."""
    versions_df = resolve_history_source(spark, data_dir, vault).versions(
        SAT_SHIPMENT_FINANCIALS, moment.date()
    )
    return as_of(versions_df, moment).select(
        F.col(BUSINESS_KEY).alias("tracking_number"),
        *names(SAT_SHIPMENT_FINANCIALS.payload),
        *LOAD_TIME,
    )


def cost_restatements(
    spark: SparkSession, data_dir: str, vault: str | None = None
) -> DataFrame:
    """Sum increases and decreases in billed revenue by billing month and restatement month."""
    total_cost = to_money(F.col("shipping_cost_usd")) + to_money(
        F.col("insurance_cost_usd")
    )
    cost_delta = total_cost - F.col("total_before")
    timeline = resolve_history_source(spark, data_dir, vault).timeline(
        SAT_SHIPMENT_FINANCIALS
    )
    return (
        timeline.look(
            total_before=lag_value(total_cost),
            billed_dts=aggregate_over_key(F.min, F.col("load_dts")),
        )
        .rows()
        .dropna(subset="total_before")
        .groupBy(
            month_start(F.col("billed_dts")).alias("billed_month"),
            month_start(F.col("load_dts")).alias("restated_month"),
        )
        .agg(
            F.count("*").alias("restatements"),
            F.count_distinct(*timeline.keys).alias("shipments"),
            to_money(F.sum(F.greatest(cost_delta, F.lit(0)))).alias("raised_usd"),
            to_money(F.sum(F.greatest(-cost_delta, F.lit(0)))).alias("lowered_usd"),
        )
    )
