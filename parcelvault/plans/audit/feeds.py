"""Change feed audits for out-of-order updates and duplicate keys within a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.dates import seconds_between
from parcelvault.model.star import CUSTOMER_ATTRIBUTES
from parcelvault.model.tables import names
from parcelvault.model.vault import CUSTOMER, SHIPMENT
from parcelvault.model.vault_types import BUSINESS_KEY
from parcelvault.operators.timeline import Timeline, max_before
from parcelvault.plans.staging import stage_feed
from parcelvault.sources.inputs import Inputs


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shipment changes that arrived after a newer change had been loaded."""
    changed_at = F.col("changed_at")
    max_prior_changed_at = F.col("newest_known")
    changes = (
        stage_feed(Inputs(spark, data_dir), SHIPMENT)
        .withColumn("tracking_number", F.col(BUSINESS_KEY))
        .select(
            "update_id", "tracking_number", "record_source", "load_dts", "changed_at"
        )
        .dropna(subset=["tracking_number", "changed_at"])
    )
    # Rows within a load are ordered by changed_at, so only earlier loads can mark a row as late.
    timeline = Timeline.of(
        changes, ["tracking_number"], ["load_dts", "changed_at", "update_id"]
    )
    return (
        timeline.look(newest_known=max_before(changed_at))
        .rows()
        .where(changed_at < max_prior_changed_at)
        .withColumn(
            "seconds_behind",
            seconds_between(changed_at, max_prior_changed_at).cast("bigint"),
        )
    )


def load_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers that appear more than once in a load or have no ID.

    An ``image_count`` of 1 indicates harmless duplicates; more indicates conflicting attributes.
    """
    customer_id = F.coalesce(BUSINESS_KEY, F.lit("")).alias("customer_id")
    counts_by_image = (
        stage_feed(Inputs(spark, data_dir), CUSTOMER)
        .groupBy(customer_id, "load_dts", *names(CUSTOMER_ATTRIBUTES))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("update_id").alias("update_count"),
            F.max("update_id").alias("last_update_id"),
        )
    )
    counts_by_load = counts_by_image.groupBy("customer_id", "load_dts").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("update_count").alias("update_count"),
        F.count("*").alias("image_count"),
        F.max("last_update_id").alias("last_update_id"),
    )
    return counts_by_load.where((F.col("row_count") > 1) | (F.col("customer_id") == ""))
