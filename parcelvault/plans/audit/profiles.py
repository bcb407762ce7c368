"""Approximate data profiling for capacity planning.

Each job builds fixed-size sketches per task and then merges them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.dates import month_start
from parcelvault.functions.frames import create_literal_df, union_all
from parcelvault.model.feeds import SHIPMENT_UPDATES
from parcelvault.model.star import FACT_SHIPMENTS
from parcelvault.model.vault import SHIPMENT
from parcelvault.model.vault_types import BUSINESS_KEY
from parcelvault.plans.staging import stage_feed
from parcelvault.sources.inputs import Inputs

_MERGE_GROUPS = 64

# 2^14 registers give a standard error under 1%.
_HLL_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MEASURES = ("shipping_cost_usd", "weight_kg", "transit_days_actual")

# This many counters keep the frequency estimation error below 0.05% of the total row count.
_FREQUENCY_COUNTERS = 6000
_MIN_FREQUENCY_SHARE = 0.001
_ROLE_COLUMNS = {
    "sender": "sender_customer_key",
    "receiver": "receiver_customer_key",
    "origin": "origin_address_key",
    "destination": "dest_address_key",
}


def _with_merge_group(rows: DataFrame) -> DataFrame:
    """Add a key for two-stage aggregation, so no task merges a sketch from every input split."""
    return rows.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)


def _union_hll_sketches(*columns: Column | str) -> Column:
    return reduce(
        F.hll_union,
        (F.hll_sketch_agg(column, _HLL_REGISTER_BITS) for column in columns),
    )


def _hash_pair(customer_col: str, address_col: str) -> Column:
    return F.when(
        F.isnotnull(customer_col) & F.isnotnull(address_col),
        F.xxhash64(customer_col, address_col),
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate key and key-pair cardinality in the shipment feed, per load month and overall."""
    sender, receiver, origin, destination = _ROLE_COLUMNS.values()
    sketches = {
        "shipments": _union_hll_sketches(BUSINESS_KEY),
        "customers": _union_hll_sketches(sender, receiver),
        "addresses": _union_hll_sketches(origin, destination),
        "customer_addresses": _union_hll_sketches(
            _hash_pair(sender, origin), _hash_pair(receiver, destination)
        ),
    }
    monthly_sketches = (
        stage_feed(Inputs(spark, data_dir), SHIPMENT)
        .transform(_with_merge_group)
        .groupBy(month_start(F.col("load_dts")).alias("month"), "merge_group")
        .agg(
            F.count("*").alias("rows"),
            *(sketch.alias(name) for name, sketch in sketches.items()),
        )
    )
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in sketches
    )
    # A placeholder row with no sketches ensures the total is returned even for an empty feed.
    placeholder_df = create_literal_df(spark, [("all", 0)], ["load_month", "rows"])
    return (
        union_all(
            [
                monthly_sketches.withColumn("load_month", F.explode(periods)),
                placeholder_df,
            ]
        )
        .groupBy("load_month")
        .agg(F.sum("rows").alias("row_count"), *estimates)
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of cost, weight and transit days by carrier and service."""
    group_keys = ["carrier_key", "service_type_key"]
    shipments = Inputs(spark, data_dir).distinct(
        FACT_SHIPMENTS, *group_keys, *_MEASURES
    )
    unpivoted_df = shipments.unpivot(group_keys, _MEASURES, "measure", "value").dropna(
        subset="value"
    )
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return unpivoted_df.groupBy(*group_keys, "measure").agg(
        F.count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max("value").alias("max_value"),
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.0045
) -> DataFrame:
    """Find the heavy hitters among the customer and address keys in the shipment feed.

    A key is returned if its estimated share of a role's rows is at least ``share``. The default
    includes every key with at least 0.5% of the rows and none with less than 0.4%. A share below
    0.1% raises ``ValueError``, since the sketch could miss such keys.
    """
    if share < _MIN_FREQUENCY_SHARE:
        raise ValueError(f"share must be at least {_MIN_FREQUENCY_SHARE}")
    role_keys = (
        Inputs(spark, data_dir)
        .read(SHIPMENT_UPDATES)
        .select([F.col(column).alias(role) for role, column in _ROLE_COLUMNS.items()])
        .unpivot([], list(_ROLE_COLUMNS), "role", "key_value")
        .dropna()
        .transform(_with_merge_group)
    )
    sketches = role_keys.groupBy("role", "merge_group").agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(key_value, {_FREQUENCY_COUNTERS})").alias(
            "sketch"
        ),
    )
    merged_sketch_sql = f"approx_top_k_combine(sketch, {_FREQUENCY_COUNTERS})"
    top_keys_by_role = sketches.groupBy("role").agg(
        F.sum("rows").alias("role_rows"),
        F.expr(
            f"approx_top_k_estimate({merged_sketch_sql}, {_FREQUENCY_COUNTERS})"
        ).alias("frequent"),
    )
    return top_keys_by_role.select(
        "role", F.inline("frequent").alias("key_value", "estimated_rows"), "role_rows"
    ).where(F.col("estimated_rows") >= F.col("role_rows") * share)
