"""Sample addresses and customers. Each row is derived from its key, so no shuffle is needed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.dates import day_literal
from parcelvault.functions.draws import round_robin, jitter_coordinate, uniform_int
from parcelvault.functions.keys import format_id
from parcelvault.model.star import CALENDAR_END, DIM_ADDRESS, DIM_CUSTOMER
from parcelvault.plans.sample import words
from parcelvault.plans.sample.sizes import count_distinct_keys, generate_sequential_keys
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.schema import conform_to_schema

# Indexed by key modulo tuple length, so keys that are multiples of the length get the first value.
ADDRESS_TYPES = ("Residential", "Commercial", "PO Box")
LOYALTY_TIERS = ("Platinum", "Gold", "Silver", "Bronze", "Standard")


def build_address_dimension(keys_df: DataFrame) -> DataFrame:
    """Generate an address for each ``address_key``.

    Sequential keys starting at 1 cycle through every combination of city and street.
    """
    key = F.col("address_key")
    cities = sorted(words.CITIES)

    def get_city_attribute(attribute: str) -> Column:
        return round_robin(key - 1, [getattr(city, attribute) for city in cities])

    street = round_robin(key - 1, sorted(words.STREETS), hold=len(cities))
    columns = {
        "street_line1": F.concat_ws(
            " ", uniform_int(key, 1, 0, 9999).cast("string"), street
        ),
        "street_line2": F.when(
            key % 5 == 0, format_id(uniform_int(key, 7, 0, 500), "Apt ", 1)
        ),
        "city": get_city_attribute("city"),
        "state_province": get_city_attribute("state_province"),
        "postal_code": format_id(uniform_int(key, 3, 0, 99999), "", 5),
        "country": F.lit("United States"),
        "latitude": jitter_coordinate(get_city_attribute("latitude"), key, 11),
        "longitude": jitter_coordinate(get_city_attribute("longitude"), key, 13),
        "address_type": round_robin(key, ADDRESS_TYPES),
        "region": get_city_attribute("region"),
    }
    return conform_to_schema(keys_df.withColumns(columns), DIM_ADDRESS)


def build_customer_dimension(keys_df: DataFrame) -> DataFrame:
    """Generate a customer for each ``customer_key``. Every fourth customer is a business."""
    key = F.col("customer_key")
    first_name = round_robin(key - 1, sorted(words.FIRST_NAMES))
    last_name = round_robin(
        key - 1, sorted(words.LAST_NAMES), hold=len(words.FIRST_NAMES)
    )
    email_local_part = F.lower(
        F.concat(first_name, F.lit("."), last_name, key.cast("string"))
    )
    phone_groups = (
        format_id(uniform_int(key, salt, 0, 9999), "-", 4) for salt in (17, 19)
    )
    days_registered = uniform_int(key, 23, 0, 1094).cast("int")
    is_business = key % 4 == 0
    columns = {
        "customer_id": format_id(key, "CUST-", 6),
        "first_name": first_name,
        "last_name": last_name,
        "company_name": F.when(
            is_business, round_robin(key - 1, sorted(words.COMPANIES))
        ),
        "customer_type": F.when(is_business, "Business").otherwise("Individual"),
        "email": F.concat(email_local_part, F.lit(f"@{words.EMAIL_DOMAIN}")),
        "phone": F.concat(F.lit("555"), *phone_groups),
        "registration_date": F.date_sub(day_literal(CALENDAR_END), days_registered),
        "loyalty_tier": round_robin(key, LOYALTY_TIERS),
    }
    return conform_to_schema(keys_df.withColumns(columns), DIM_CUSTOMER)


def sample_address_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a sample address dimension sized to match the input data."""
    (count,) = count_distinct_keys(Inputs(spark, data_dir), DIM_ADDRESS)
    return build_address_dimension(generate_sequential_keys(spark, DIM_ADDRESS, count))


def sample_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a sample customer dimension sized to match the input data."""
    (count,) = count_distinct_keys(Inputs(spark, data_dir), DIM_CUSTOMER)
    return build_customer_dimension(
        generate_sequential_keys(spark, DIM_CUSTOMER, count)
    )
