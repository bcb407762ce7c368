"""Deterministic hash-based assignments of real shipments, e.g. for experiments or spot checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.draws import category_from_draw, hash_bucket
from parcelvault.model.star import FACT_SHIPMENTS
from parcelvault.plans.sample.shipments import STATUS_SALT, STATUS_WEIGHTS
from parcelvault.sources.inputs import Inputs


def _read_shipment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Inputs(spark, data_dir).read(FACT_SHIPMENTS).select("shipment_key").distinct()
    )


def shipment_buckets(
    spark: SparkSession, data_dir: str, buckets: int = 10
) -> DataFrame:
    """Assign each shipment two independent, uniformly distributed hash buckets."""
    key = F.col("shipment_key")
    return _read_shipment_keys(spark, data_dir).withColumns(
        {
            "bucket_a": hash_bucket(key, 13, buckets, first=1),
            "bucket_b": hash_bucket(key, 17, buckets, first=1),
        }
    )


def shipment_status_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a status for each shipment using the sample weights, ignoring its stored status."""
    draw = hash_bucket(F.col("shipment_key"), STATUS_SALT, sum(STATUS_WEIGHTS.values()))
    draws_df = _read_shipment_keys(spark, data_dir).withColumn("draw", draw)
    return draws_df.withColumn(
        "category", category_from_draw(F.col("draw"), STATUS_WEIGHTS)
    )
