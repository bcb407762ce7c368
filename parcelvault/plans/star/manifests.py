"""Parse manifest file lines and look up their dimension keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.dates import to_date_key
from parcelvault.functions.frames import union_all, with_columns_computed_once
from parcelvault.functions.keys import normalise_key
from parcelvault.model.feeds import MANIFEST_FIELDS, MANIFEST_LINES
from parcelvault.model.tables import Field, TableSpec, keyed_table, names, rejects_table
from parcelvault.model.vault import CARRIER_ROLE, RECEIVER, SENDER, SERVICE_ROLE
from parcelvault.model.vault_types import BUSINESS_KEY
from parcelvault.operators.constraints import any_violation, length_checks, null_checks
from parcelvault.operators.joins import lookup
from parcelvault.plans.staging import stage_rows
from parcelvault.session import run_concurrently
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.warehouse import Warehouse

STAGED_MANIFESTS = keyed_table(
    "staged_manifests",
    *MANIFEST_LINES.pick("line_id", "file_name", "load_dts"),
    *MANIFEST_FIELDS,
)
QUARANTINED_MANIFESTS = rejects_table("quarantined_manifests", MANIFEST_LINES)

# Validation outcomes for a line, stored in the ``verdict`` column.
ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

# The accepted format for each type. A cast alone would also allow signs, exponents and NaN.
_TYPE_PATTERNS = {
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "double": r"\A[0-9]+(\.[0-9]+)?\z",
}

_MANIFEST_ROLES = (SENDER, RECEIVER, CARRIER_ROLE, SERVICE_ROLE)


def _parse_field(field: Field) -> Column:
    value = F.col(field.name)
    if field.type not in _TYPE_PATTERNS:
        return value
    return F.when(value.rlike(_TYPE_PATTERNS[field.type]), value.try_cast(field.type))


def _has_parse_error(field_type: str) -> Column:
    return any_violation(
        F.col(field.name).isNotNull() & F.col("typed")[field.name].isNull()
        for field in MANIFEST_FIELDS
        if field.type == field_type
    )


def parse_manifest_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line, adding a ``verdict`` and either its typed fields or a ``reject_reason``.

    Blank lines and headers are marked as skipped. Malformed input never raises an error.
    """
    split_df = with_columns_computed_once(lines_df, pieces=F.split("raw_line", ";"))
    raw_fields = {
        field.name: F.nullif(F.trim(F.get("pieces", position)), F.lit(""))
        for position, field in enumerate(MANIFEST_FIELDS)
    }
    typed_fields = F.struct(
        *(_parse_field(field).alias(field.name) for field in MANIFEST_FIELDS)
    )
    parsed_df = with_columns_computed_once(
        with_columns_computed_once(split_df, **raw_fields), typed=typed_fields
    )

    is_blank = F.coalesce(F.trim("raw_line"), F.lit("")) == ""
    is_header = F.col("tracking_number").eqNullSafe("tracking_number")
    reject_reason = (
        F.when(is_blank | is_header, None)
        .when(F.size("pieces") != len(MANIFEST_FIELDS), "field_count")
        .when(any_violation(null_checks(MANIFEST_FIELDS).values()), "missing_value")
        .when(any_violation(length_checks(MANIFEST_FIELDS).values()), "too_long")
        .when(_has_parse_error("date"), "bad_date")
        .when(_has_parse_error("double"), "bad_number")
    )
    verdict = (
        F.when(is_blank | is_header, SKIPPED)
        .when(F.col("reject_reason").isNotNull(), REJECTED)
        .otherwise(ACCEPTED)
    )
    return (
        with_columns_computed_once(parsed_df, reject_reason=reject_reason)
        .withColumn("verdict", verdict)
        .withColumn("typed", F.when(F.col("verdict") == ACCEPTED, F.col("typed")))
        .select(*lines_df.columns, "typed.*", "verdict", "reject_reason")
    )


def route_manifest_lines(warehouse: Warehouse, parsed: DataFrame) -> None:
    """Write accepted lines to staging and rejected lines to quarantine, skipping duplicates."""

    def write_lines(verdict: str, spec: TableSpec) -> None:
        lines_df = parsed.where(F.col("verdict") == verdict).select(spec.columns)
        warehouse.table(spec).insert_new(lines_df.distinct())

    run_concurrently(
        warehouse.spark,
        [
            lambda: write_lines(ACCEPTED, STAGED_MANIFESTS),
            lambda: write_lines(REJECTED, QUARANTINED_MANIFESTS),
        ],
    )


def manifest_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest manifest lines into a typed staging table and quarantine the invalid ones."""
    warehouse = Warehouse(spark, target)
    lines_df = Inputs(spark, data_dir).read(MANIFEST_LINES)
    route_manifest_lines(warehouse, parse_manifest_lines(lines_df))
    output_dfs = (
        warehouse.table(spec).read()
        for spec in (STAGED_MANIFESTS, QUARANTINED_MANIFESTS)
    )
    columns = ["line_id", "file_name", *names(MANIFEST_FIELDS), "reject_reason"]
    return union_all(output_dfs).select(columns)


def manifest_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the business keys of accepted manifest lines with surrogate keys.

    If several dimension rows match, the highest key is used. Lines that reference a late-arriving
    dimension row are kept, with ``is_complete`` set to false.
    """
    inputs = Inputs(spark, data_dir)
    parsed_df = parse_manifest_lines(inputs.distinct(MANIFEST_LINES, "raw_line"))
    key_columns = ["tracking_number", *(role.name for role in _MANIFEST_ROLES)]
    lines_df = parsed_df.where(F.col("verdict") == ACCEPTED).withColumns(
        {name: normalise_key(name) for name in key_columns}
    )
    for role in _MANIFEST_ROLES:
        dimension = role.dimension
        max_keys_df = (
            stage_rows(inputs.read(dimension), role.entity)
            .groupBy(BUSINESS_KEY)
            .max(dimension.key)
        )
        lines_df = lookup(
            lines_df, max_keys_df.toDF(role.name, role.surrogate), role.name
        )

    surrogate_keys = [role.surrogate for role in _MANIFEST_ROLES]
    return lines_df.select(
        "line_id",
        "tracking_number",
        to_date_key("ship_date").alias("ship_date_key"),
        *surrogate_keys,
        (~any_violation(map(F.isnull, surrogate_keys))).alias("is_complete"),
    )
