"""Business rule audits. Violations are rare, so rows are deduplicated after filtering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.frames import with_columns_computed_once
from parcelvault.functions.tariff import has_arrived, pricing_columns, status_flags
from parcelvault.model.star import DIM_PACKAGE_TYPE, DIM_SERVICE_TYPE, FACT_SHIPMENTS
from parcelvault.operators.constraints import any_violation
from parcelvault.operators.joins import lookup
from parcelvault.sources.inputs import Inputs

# Maps each rule that has an expected value to the column it validates.
_PRICING_RULE_COLUMNS = {
    "shipping_cost": "shipping_cost_usd",
    "insurance_cost": "insurance_cost_usd",
    "planned_days": "transit_days_planned",
}


def fact_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shipments that violate the cost, planned days, status flag or delivery rules."""
    pricing_exprs = pricing_columns()
    status = F.col("status_key")
    fact_df = Inputs(spark, data_dir).read(FACT_SHIPMENTS)
    priced_df = with_columns_computed_once(
        fact_df,
        **{rule: pricing_exprs[name] for rule, name in _PRICING_RULE_COLUMNS.items()}
    )

    violations = {
        rule: F.col(name) != F.col(rule) for rule, name in _PRICING_RULE_COLUMNS.items()
    }
    violations["flags"] = any_violation(
        F.col(name) != expected for name, expected in status_flags(status).items()
    )
    violations["delivery"] = any_violation(
        F.col(name).isNotNull() != has_arrived(status)
        for name in ("delivery_date_key", "transit_days_actual")
    )
    rule_name = F.col("rule_name")
    expected_value = F.coalesce(
        *(F.when(rule_name == rule, F.col(rule)) for rule in _PRICING_RULE_COLUMNS)
    )
    violated_rules = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in violations.items())
    )
    return (
        priced_df.withColumn("rule_name", F.explode(violated_rules))
        .where(rule_name.isNotNull())
        .select(
            "shipment_key",
            "rule_name",
            expected_value.cast("double").alias("expected_value"),
        )
        .distinct()
    )


def _parse_longest_side(dimensions: Column) -> Column:
    """Return the largest dimension in an ``LxWxH`` string, or null for any other format."""
    sides = F.split(dimensions, "x").try_cast("array<double>")
    return F.when(dimensions.rlike(r"\A[0-9]+x[0-9]+x[0-9]+\z"), F.array_max(sides))


def package_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shipments that exceed the weight or length limits of their package or service."""
    inputs = Inputs(spark, data_dir)
    packages = inputs.read(DIM_PACKAGE_TYPE).select(
        "package_type_key",
        F.col("max_weight_kg").alias("package_kg"),
        _parse_longest_side(F.col("max_dimensions_cm")).alias("longest_side"),
    )
    services = inputs.read(DIM_SERVICE_TYPE).select(
        "service_type_key", F.col("max_weight_kg").alias("service_kg"), "max_length_cm"
    )
    shipments = lookup(inputs.read(FACT_SHIPMENTS), packages, "package_type_key")
    shipments = lookup(shipments, services, "service_type_key")
    violations = {
        "over_package_weight": F.col("weight_kg") > F.col("package_kg"),
        "over_service_weight": F.col("weight_kg") > F.col("service_kg"),
        "over_service_length": F.col("longest_side") > F.col("max_length_cm"),
    }
    flags = (
        is_violated.eqNullSafe(True).alias(name)
        for name, is_violated in violations.items()
    )
    over_limit_df = shipments.where(any_violation(violations.values()))
    return over_limit_df.select("shipment_key", "weight_kg", *flags).distinct()
