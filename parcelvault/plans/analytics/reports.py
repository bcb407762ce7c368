"""Star schema reports. Where possible, the fact is aggregated by surrogate key before joining."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelvault.functions.dates import (
    date_from_key,
    to_date_key,
    day_literal,
    explode_date_range,
)
from parcelvault.functions.frames import top_n_per_key, union_all
from parcelvault.functions.keys import normalise_key
from parcelvault.functions.tariff import to_money
from parcelvault.model.star import (
    CALENDAR_END,
    CALENDAR_START,
    DIM_ADDRESS,
    DIM_CARRIER,
    DIM_SERVICE_TYPE,
    FACT_SHIPMENTS,
)
from parcelvault.model.vault import CUSTOMER, RECEIVER, SENDER
from parcelvault.model.vault_types import BUSINESS_KEY
from parcelvault.operators.joins import lookup
from parcelvault.plans.staging import get_business_key_mapping, resolve_business_keys
from parcelvault.sources.inputs import Inputs

_CARRIER_SERVICE_KEYS = ("carrier_key", "service_type_key")
_COST_COLUMNS = ("shipping_cost_usd", "insurance_cost_usd")


def _revenue() -> Column:
    return F.col("shipping_cost_usd") + F.col("insurance_cost_usd")


def _fraction_where(condition: Column) -> Column:
    """Return the fraction of rows where the condition is true, ignoring rows where it is null."""
    return F.avg(condition.cast("int"))


def _with_carrier_and_service(df: DataFrame, inputs: Inputs) -> DataFrame:
    df = lookup(df, inputs.read(DIM_CARRIER), "carrier_key")
    return lookup(df, inputs.read(DIM_SERVICE_TYPE), "service_type_key")


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipments, weight and revenue by month, carrier and service, with all subtotals."""
    inputs = Inputs(spark, data_dir)
    keys = ["ship_date_key", *_CARRIER_SERVICE_KEYS]
    measures = {
        "shipments": F.lit(1),
        "weight_kg": F.col("weight_kg"),
        "revenue_usd": _revenue(),
    }
    daily_totals = (
        inputs.distinct(FACT_SHIPMENTS, *keys, "weight_kg", *_COST_COLUMNS)
        .groupBy(keys)
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
    )
    dimensions = {
        "ship_month": F.date_format(date_from_key(F.col("ship_date_key")), "yyyy-MM"),
        "carrier_code": normalise_key("carrier_code"),
        "service_code": normalise_key("service_code"),
    }
    return (
        _with_carrier_and_service(daily_totals, inputs)
        .withColumns(dimensions)
        .fillna("unknown", list(dimensions))
        .cube(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .fillna("all", list(dimensions))
    )


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time, first-attempt, return, damage and loss rates by carrier and service."""
    inputs = Inputs(spark, data_dir)
    rate_flags = {
        "return_rate": "is_return",
        "damage_rate": "is_damaged",
        "loss_rate": "is_lost",
    }
    transit_days = F.col("transit_days_actual")
    attempts = F.col("delivery_attempts")
    metrics = {
        "shipments": F.count("*"),
        "arrived": F.count(transit_days),
        "on_time_rate": _fraction_where(transit_days <= F.col("transit_days_planned")),
        "mean_transit_days": F.avg(transit_days),
        "first_attempt_rate": _fraction_where(
            F.when(transit_days.isNotNull(), attempts == 1)
        ),
        **{name: _fraction_where(F.col(flag)) for name, flag in rate_flags.items()},
    }
    input_cols = [
        "transit_days_actual",
        "transit_days_planned",
        "delivery_attempts",
        *rate_flags.values(),
    ]
    metrics_df = (
        inputs.distinct(FACT_SHIPMENTS, *_CARRIER_SERVICE_KEYS, *input_cols)
        .groupBy(*_CARRIER_SERVICE_KEYS)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    enriched_df = _with_carrier_and_service(metrics_df, inputs)
    return enriched_df.select(
        *_CARRIER_SERVICE_KEYS, "carrier_name", "service_name", *metrics
    )


def lane_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipments by city-to-city lane, with each lane's share of its origin's volume."""
    inputs = Inputs(spark, data_dir)
    cities = inputs.distinct(DIM_ADDRESS, "state_province", "city")
    city_cols_by_key = {
        "origin_address_key": ["origin_state", "origin_city"],
        "dest_address_key": ["dest_state", "dest_city"],
    }
    input_cols = [
        "sender_customer_key",
        "weight_kg",
        "shipping_cost_usd",
        "distance_km",
    ]
    shipments = inputs.distinct(FACT_SHIPMENTS, *city_cols_by_key, *input_cols)
    for join_key, city_cols in city_cols_by_key.items():
        shipments = lookup(
            shipments, cities.toDF(join_key, *city_cols), join_key, "inner"
        )

    origin_cols, dest_cols = city_cols_by_key.values()
    lanes = shipments.groupBy(*origin_cols, *dest_cols).agg(
        F.count("*").alias("shipments"),
        F.count_distinct("sender_customer_key").alias("senders"),
        F.sum("weight_kg").alias("weight_kg"),
        F.sum("shipping_cost_usd").alias("shipping_cost_usd"),
        F.avg("distance_km").alias("mean_distance_km"),
    )
    # Window partitions are bounded: even a high-volume origin has at most one row per destination.
    origin_total = F.sum("shipments").over(Window.partitionBy(origin_cols))
    return lanes.withColumn("origin_share", F.col("shipments") / origin_total)


def daily_shipment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipped and arrived parcels per carrier for every calendar date."""
    inputs = Inputs(spark, data_dir)
    date_roles = {"shipped": "ship_date_key", "arrived": "delivery_date_key"}
    counts = (
        inputs.distinct(FACT_SHIPMENTS, "carrier_key", *date_roles.values())
        .unpivot("carrier_key", list(date_roles.values()), "role", "date_key")
        .groupBy("carrier_key", "date_key")
        .agg(
            *(
                F.count_if(F.col("role") == column).alias(name)
                for name, column in date_roles.items()
            )
        )
    )
    date_spine = (
        inputs.read(DIM_CARRIER)
        .select(
            "carrier_key",
            explode_date_range(CALENDAR_START, CALENDAR_END).alias("full_date"),
        )
        .withColumn("date_key", to_date_key("full_date"))
    )
    rolling_7d_window = (
        Window.partitionBy("carrier_key").orderBy("full_date").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("carrier_key", F.year("full_date")).orderBy(
        "full_date"
    )
    daily_counts = date_spine.join(counts, ["carrier_key", "date_key"], "left").fillna(
        0, list(date_roles)
    )
    return daily_counts.select(
        "carrier_key",
        "full_date",
        *date_roles,
        F.sum("shipped").over(rolling_7d_window).alias("shipped_7_days"),
        F.sum("shipped").over(ytd_window).alias("shipped_year_to_date"),
    )


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipments sent, shipments received and spend across each customer ID's accounts."""
    inputs = Inputs(spark, data_dir)
    customer_keys = [SENDER.surrogate, RECEIVER.surrogate]
    shipments = inputs.distinct(
        FACT_SHIPMENTS, *customer_keys, "ship_date_key", *_COST_COLUMNS
    )
    shipments = shipments.withColumn("ship_date", date_from_key(F.col("ship_date_key")))
    shipments = resolve_business_keys(shipments, inputs, [SENDER, RECEIVER])

    # Explode into sender and receiver rows; the union below keeps customers with no shipments.
    is_sender = F.col("is_sender")
    shipments_by_role = shipments.withColumn(
        "is_sender", F.explode(F.lit([True, False]))
    ).withColumn(
        "customer_id",
        F.when(is_sender, F.col("sender_id")).otherwise(F.col("receiver_id")),
    )
    ship_date = F.col("ship_date")
    is_in_calendar = ship_date.between(
        day_literal(CALENDAR_START), day_literal(CALENDAR_END)
    )
    sent_date = F.when(is_sender & is_in_calendar, ship_date)
    all_customers = get_business_key_mapping(inputs, CUSTOMER).select(
        F.col(BUSINESS_KEY).alias("customer_id")
    )
    return (
        union_all([shipments_by_role.dropna(subset="customer_id"), all_customers])
        .groupBy("customer_id")
        .agg(
            F.count_if(is_sender).alias("sent"),
            F.count_if(~is_sender).alias("received"),
            F.count_distinct(F.when(is_sender, F.col("receiver_id"))).alias(
                "receivers"
            ),
            F.sum(F.when(is_sender, _revenue()).otherwise(0.0)).alias("spend_usd"),
            F.min(sent_date).alias("first_ship_date"),
            F.max(sent_date).alias("last_ship_date"),
        )
    )


def top_senders_by_region(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """List the senders with the highest shipping spend in each origin region."""
    inputs = Inputs(spark, data_dir)
    keys = ["origin_address_key", "sender_customer_key"]
    account_spend = (
        inputs.distinct(FACT_SHIPMENTS, *keys, "shipping_cost_usd")
        .groupBy(keys)
        .agg(
            F.count("*").alias("rows"),
            F.sum(to_money(F.col("shipping_cost_usd"))).alias("spend"),
        )
    )
    regions = inputs.distinct(DIM_ADDRESS, "region").toDF(
        "origin_address_key", "region"
    )
    spend_with_region = lookup(account_spend, regions, "origin_address_key", "inner")
    senders = (
        resolve_business_keys(spend_with_region, inputs, [SENDER], "inner")
        .groupBy("region", F.col("sender_id").alias("customer_id"))
        .agg(
            F.sum("rows").alias("shipments"),
            to_money(F.sum("spend")).alias("spend_usd"),
        )
    )
    top_senders = top_n_per_key(
        senders, ["region"], [F.desc("spend_usd"), "customer_id"], limit, "position"
    )
    return top_senders.select(
        "region", "position", "customer_id", "shipments", "spend_usd"
    )
