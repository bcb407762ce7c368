"""Sample shipments. Each row is derived from its key and the table sizes, so no shuffle is needed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.dates import to_date_key, day_literal
from parcelvault.functions.draws import uniform_int, weighted_category
from parcelvault.functions.keys import format_id
from parcelvault.functions.lookups import map_lookup
from parcelvault.functions.tariff import (
    STANDARD_TARIFF,
    Tariff,
    has_arrived,
    pricing_columns,
    status_flags,
)
from parcelvault.model.feeds import SHIPMENT_BOOKINGS
from parcelvault.model.star import (
    CALENDAR_START,
    DIM_CARRIER,
    DIM_PACKAGE_TYPE,
    DIM_SERVICE_TYPE,
    FACT_SHIPMENTS,
)
from parcelvault.plans.sample.seeds import SEED_ROWS
from parcelvault.plans.sample.sizes import SampleSizes, generate_sequential_keys
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.schema import conform_to_schema

# Percentage of shipments per status_key, in descending order of frequency.
STATUS_WEIGHTS = {
    6: 65,
    4: 5,
    5: 5,
    3: 5,
    2: 5,
    7: 3,
    8: 3,
    1: 2,
    9: 2,
    10: 2,
    11: 2,
    12: 1,
}
STATUS_SALT = 23

# (min, max) transit days per service_type_key, with a default for all other services.
TRANSIT_DAY_RANGES = {
    1: (2, 8),
    2: (1, 3),
    3: (1, 1),
    4: (0, 0),
    5: (2, 8),
    6: (1, 3),
    8: (5, 18),
}
DEFAULT_TRANSIT_DAY_RANGE = (1, 5)


def generate_base_shipments(keys_df: DataFrame, sizes: SampleSizes) -> DataFrame:
    """Generate a tracking number, ship date, foreign keys and raw measures per ``shipment_key``."""
    key = F.col("shipment_key")
    ship_date_offset = uniform_int(key, 1, 0, 1094).cast("int")
    columns = {
        "tracking_number": format_id(key, "TRK", 12),
        "ship_date": F.date_add(day_literal(CALENDAR_START), ship_date_offset),
        "origin_address_key": uniform_int(key, 3, 1, sizes.addresses),
        "dest_address_key": uniform_int(key, 5, 1, sizes.addresses),
        "sender_customer_key": uniform_int(key, 7, 1, sizes.customers),
        "receiver_customer_key": uniform_int(key, 11, 1, sizes.customers),
        "carrier_key": uniform_int(key, 13, 1, len(SEED_ROWS[DIM_CARRIER])),
        "service_type_key": uniform_int(key, 17, 1, len(SEED_ROWS[DIM_SERVICE_TYPE])),
        "package_type_key": uniform_int(key, 19, 1, len(SEED_ROWS[DIM_PACKAGE_TYPE])),
        "status_key": weighted_category(key, STATUS_SALT, STATUS_WEIGHTS).cast(
            "bigint"
        ),
        "weight_kg": uniform_int(key, 29, 10, 2009) / 100,
        "declared_value_usd": uniform_int(key, 31, 500, 50499) / 100,
        "distance_km": uniform_int(key, 37, 50, 3049).cast("double"),
        "delivery_attempts": uniform_int(key, 41, 1, 3).cast("int"),
    }
    return keys_df.withColumns(columns)


def with_delivery_outcome(shipments_df: DataFrame) -> DataFrame:
    """Add both date keys, status flags, and generated transit days for shipments that arrived."""
    key, service_key, status_key = map(
        F.col, ("shipment_key", "service_type_key", "status_key")
    )
    min_days, max_days = (
        map_lookup(
            service_key,
            {service: bounds[i] for service, bounds in TRANSIT_DAY_RANGES.items()},
            default,
        )
        for i, default in enumerate(DEFAULT_TRANSIT_DAY_RANGE)
    )
    transit_days = uniform_int(key, 43, min_days, max_days)
    return shipments_df.withColumn(
        "transit_days_actual", F.when(has_arrived(status_key), transit_days.cast("int"))
    ).withColumns(
        {
            "ship_date_key": to_date_key("ship_date"),
            "delivery_date_key": to_date_key(
                F.date_add("ship_date", "transit_days_actual")
            ),
            **status_flags(status_key),
        }
    )


def build_shipment_fact(
    keys_df: DataFrame, sizes: SampleSizes, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Build a complete fact row for each ``shipment_key``, priced using ``tariff``."""
    shipments_df = with_delivery_outcome(
        generate_base_shipments(keys_df, sizes)
    ).withColumns(pricing_columns(tariff))
    return conform_to_schema(shipments_df, FACT_SHIPMENTS)


def sample_shipment_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one unpriced sample shipment for each shipment in the input data."""
    sizes = SampleSizes.like(Inputs(spark, data_dir))
    return generate_base_shipments(
        generate_sequential_keys(spark, FACT_SHIPMENTS, sizes.shipments), sizes
    )


def sample_shipment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a priced sample fact table sized to match the input data."""
    sizes = SampleSizes.like(Inputs(spark, data_dir))
    return build_shipment_fact(
        generate_sequential_keys(spark, FACT_SHIPMENTS, sizes.shipments), sizes
    )


def sample_delivery_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic sample delivery outcome for each booking, replacing the real one."""
    bookings_df = Inputs(spark, data_dir).distinct(
        SHIPMENT_BOOKINGS, "ship_date", "service_type_key", "status_key"
    )
    return with_delivery_outcome(bookings_df).select(
        "shipment_key",
        "ship_date_key",
        "delivery_date_key",
        "transit_days_actual",
        "is_return",
        "is_damaged",
        "is_lost",
    )
