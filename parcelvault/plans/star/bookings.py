"""Build the shipment fact table from raw bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.dates import to_date_key
from parcelvault.functions.frames import with_columns_computed_once
from parcelvault.functions.tariff import (
    STANDARD_TARIFF,
    Tariff,
    has_arrived,
    pricing_columns,
    status_flags,
)
from parcelvault.model.feeds import SHIPMENT_BOOKINGS
from parcelvault.model.star import CALENDAR_END, CALENDAR_START, FACT_SHIPMENTS
from parcelvault.model.tables import TableSpec, rejects_table
from parcelvault.operators.audits import AuditFailed
from parcelvault.operators.constraints import constraint_violation
from parcelvault.session import run_concurrently
from parcelvault.sources.calendar import calendar
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.warehouse import Warehouse

REJECTED_BOOKINGS = rejects_table("rejected_bookings", SHIPMENT_BOOKINGS)

_REGISTER_COLUMNS = (
    "shipment_key",
    "tracking_number",
    "weight_kg",
    "insurance_cost_usd",
    "delivery_attempts",
    "is_return",
    "is_damaged",
    "is_lost",
)
SHIPMENT_REGISTER = TableSpec(
    "shipment_register", tuple(map(FACT_SHIPMENTS.field, _REGISTER_COLUMNS))
)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, extending its range to cover every date in the bookings."""
    date_columns = ("ship_date", "status_date")
    bookings_df = Inputs(spark, data_dir).read(SHIPMENT_BOOKINGS)
    date_bounds = bookings_df.agg(
        F.min(F.least(*date_columns)), F.max(F.greatest(*date_columns))
    ).first()
    required_dates = [CALENDAR_START, CALENDAR_END, *filter(None, date_bounds)]
    return calendar(spark, min(required_dates), max(required_dates))


def shipment_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipping cost, insurance and planned transit days for all bookings, complete or not."""
    bookings_df = Inputs(spark, data_dir).distinct(
        SHIPMENT_BOOKINGS,
        "service_type_key",
        "weight_kg",
        "distance_km",
        "declared_value_usd",
    )
    price_columns = pricing_columns()
    return bookings_df.withColumns(price_columns).select("shipment_key", *price_columns)


def with_fact_columns(
    bookings_df: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Add the fact table's derived columns: date keys, transit days, prices and status flags."""
    status = F.col("status_key")
    delivery_date = F.when(has_arrived(status), F.col("status_date"))
    return with_columns_computed_once(
        bookings_df,
        ship_date_key=to_date_key("ship_date"),
        delivery_date_key=to_date_key(delivery_date),
        transit_days_actual=F.datediff(delivery_date, "ship_date"),
        **pricing_columns(tariff),
        **status_flags(status),
    )


def star_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the fact table with priced bookings, rejecting those that violate its constraints.

    Raises ``AuditFailed`` unless every distinct booking was either loaded or rejected.
    """
    warehouse = Warehouse(spark, target)
    bookings_df = Inputs(spark, data_dir).read(SHIPMENT_BOOKINGS)
    reject_reason = constraint_violation(FACT_SHIPMENTS.fields)
    accepted_df = with_fact_columns(bookings_df.distinct()).where(
        reject_reason.isNull()
    )
    rejected_df = (
        with_fact_columns(bookings_df)
        .select(*bookings_df.columns, reject_reason.alias("reject_reason"))
        .dropna(subset="reject_reason")
        .distinct()
    )
    fact_result, rejects_result, expected_count = run_concurrently(
        spark,
        [
            lambda: warehouse.table(FACT_SHIPMENTS).replace(accepted_df),
            lambda: warehouse.table(REJECTED_BOOKINGS).replace(rejected_df),
            bookings_df.select("shipment_key").distinct().count,
        ],
    )
    if fact_result.count + rejects_result.count != expected_count:
        raise AuditFailed(
            f"{expected_count} bookings gave {fact_result.count} fact rows and {rejects_result.count} rejects"
        )
    return fact_result.rows


def shipment_register(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the shipment register from the fact table, then append bookings with column defaults."""
    inputs = Inputs(spark, data_dir)
    register_table = Warehouse(spark, target).table(SHIPMENT_REGISTER)
    register_table.replace(inputs.read(FACT_SHIPMENTS))
    register_table.append(inputs.read(SHIPMENT_BOOKINGS))
    return register_table.read()
