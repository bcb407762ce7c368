"""Audits of the declared primary key, foreign key, NOT NULL and length constraints."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.frames import union_all
from parcelvault.model import star
from parcelvault.model.feeds import (
    CHANGE_FEEDS,
    SHIPMENT_BOOKINGS,
    SHIPMENT_UPDATES,
    get_image_fields,
)
from parcelvault.model.star import FACT_SHIPMENTS
from parcelvault.model.tables import TableSpec
from parcelvault.operators.audits import (
    count_nulls,
    count_length_violations,
    count_rows,
)
from parcelvault.operators.key_audits import (
    broken_primary_keys,
    foreign_key_counts,
    orphan_counts,
)
from parcelvault.sources.inputs import Inputs

# Maps each required foreign key to the output column for its orphan count.
_ORPHAN_COUNT_COLUMNS = {
    "ship_date_key": "orphan_ship_dates",
    "origin_address_key": "orphan_origins",
    "dest_address_key": "orphan_destinations",
    "sender_customer_key": "orphan_senders",
    "receiver_customer_key": "orphan_receivers",
    "carrier_key": "orphan_carriers",
    "service_type_key": "orphan_service_types",
    "package_type_key": "orphan_package_types",
    "status_key": "orphan_statuses",
}


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the eight star schema tables."""
    counts = count_rows(Inputs(spark, data_dir).read_all(star.TABLES))
    return counts.withColumn("table_name", F.upper("table_name")).orderBy("table_name")


def star_orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the orphaned fact row count for each of the nine required foreign keys."""
    counts = orphan_counts(
        FACT_SHIPMENTS, Inputs(spark, data_dir).read_all(star.TABLES)
    )
    return counts.agg(
        *(
            F.sum(F.when(F.col("column_name") == foreign_key, F.col("orphans"))).alias(
                output_col
            )
            for foreign_key, output_col in _ORPHAN_COUNT_COLUMNS.items()
        )
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of all ten foreign keys in the fact table and its change feed."""
    inputs = Inputs(spark, data_dir)
    feed = replace(SHIPMENT_UPDATES, foreign_keys=FACT_SHIPMENTS.foreign_keys)
    child_tables = inputs.read_all([FACT_SHIPMENTS, feed])
    parent_tables = inputs.read_all(star.TABLES)
    return foreign_key_counts(child_tables, parent_tables).drop(
        "parent_table", "null_rows"
    )


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate primary key values in the star schema."""
    return union_all(
        broken_primary_keys(df, spec.primary_key).select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).alias("key_value"),
            "row_count",
            (F.col("row_count") - 1).alias("surplus_rows"),
        )
        for spec, df in Inputs(spark, data_dir).read_all(star.SOURCE_TABLES).items()
    )


def _read_feed_images(inputs: Inputs) -> dict[TableSpec, DataFrame]:
    return {
        replace(feed, fields=get_image_fields(feed)): inputs.read(feed)
        for feed in CHANGE_FEEDS
    }


def not_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column of the change feeds and shipment bookings."""
    inputs = Inputs(spark, data_dir)
    return count_nulls(_read_feed_images(inputs) | inputs.read_all([SHIPMENT_BOOKINGS]))


def length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the string values in the change feeds that exceed their column's maximum length."""
    return count_length_violations(_read_feed_images(Inputs(spark, data_dir)))
