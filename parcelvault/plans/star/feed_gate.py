"""Validate each change feed against its constraints and quarantine the invalid rows."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.frames import union_all
from parcelvault.model.feeds import CHANGE_FEEDS, get_image_fields
from parcelvault.model.tables import Field, TableSpec
from parcelvault.operators.constraints import (
    any_violation,
    violating_columns,
    length_checks,
    null_checks,
)
from parcelvault.session import run_concurrently
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.warehouse import Warehouse


def get_quarantine_spec(feed: TableSpec) -> TableSpec:
    """Return the spec of a feed's quarantine table, which also lists the columns that failed."""
    violation_fields = (
        Field("null_columns", "string"),
        Field("long_columns", "string"),
    )
    return replace(feed.extended(*violation_fields), name=f"quarantined_{feed.name}")


def split_feed(df: DataFrame, feed: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split a feed into valid and invalid rows, deduplicating both."""
    null_rules = null_checks(get_image_fields(feed))
    length_rules = length_checks(get_image_fields(feed))
    is_invalid = any_violation([*null_rules.values(), *length_rules.values()])
    violations = {
        "null_columns": violating_columns(null_rules),
        "long_columns": violating_columns(length_rules),
    }
    return df.where(~is_invalid).distinct(), df.where(
        is_invalid
    ).distinct().withColumns(violations)


def feed_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the valid and quarantined rows of the three feeds, and return the violations.

    Valid rows are written under their feed's name, so downstream jobs can use the target as input.
    Nothing is written if any feed's columns or types differ from its declared schema.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, target)
    run_concurrently(
        spark, (partial(inputs.require_declared_schema, feed) for feed in CHANGE_FEEDS)
    )

    outputs = {}
    for feed in CHANGE_FEEDS:
        outputs[feed], outputs[get_quarantine_spec(feed)] = split_feed(
            inputs.read(feed), feed
        )
    warehouse.replace_all(outputs)

    return union_all(
        warehouse.table(get_quarantine_spec(feed))
        .read()
        .select(
            F.lit(feed.name).alias("feed"), "update_id", "null_columns", "long_columns"
        )
        for feed in CHANGE_FEEDS
    )
