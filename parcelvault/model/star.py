"""The star schema: seven dimension tables and the shipment fact table."""

from datetime import date

from parcelvault.model.tables import Field, keyed_table, text

CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2025, 12, 31)

DIM_DATE = keyed_table(
    "dim_date",
    Field("date_key", "int"),
    Field("full_date", "date"),
    Field("day_of_week", "tinyint"),
    text("day_name", 10),
    Field("day_of_month", "tinyint"),
    Field("day_of_year", "smallint"),
    Field("week_of_year", "tinyint"),
    Field("month_number", "tinyint"),
    text("month_name", 10),
    Field("quarter", "tinyint"),
    Field("year", "smallint"),
    Field("is_weekend", "boolean"),
    Field("is_holiday", "boolean"),
)

DIM_ADDRESS = keyed_table(
    "dim_address",
    Field("address_key", "bigint"),
    text("street_line1", 200),
    text("street_line2", 200, nullable=True),
    text("city", 100),
    text("state_province", 50),
    text("postal_code", 20),
    text("country", 50),
    Field("latitude", "double", nullable=True),
    Field("longitude", "double", nullable=True),
    text("address_type", 20),
    text("region", 50),
)

DIM_CUSTOMER = keyed_table(
    "dim_customer",
    Field("customer_key", "bigint"),
    text("customer_id", 20),
    text("first_name", 50),
    text("last_name", 50),
    text("company_name", 100, nullable=True),
    text("customer_type", 20),
    text("email", 100, nullable=True),
    text("phone", 20, nullable=True),
    Field("registration_date", "date"),
    text("loyalty_tier", 20),
)

# Descriptive customer attributes, excluding the surrogate and business keys.
CUSTOMER_ATTRIBUTES = DIM_CUSTOMER.fields[2:]

DIM_CARRIER = keyed_table(
    "dim_carrier",
    Field("carrier_key", "bigint"),
    text("carrier_code", 10),
    text("carrier_name", 100),
    text("carrier_type", 30),
    text("headquarters", 100),
    Field("fleet_size", "int"),
    Field("rating", "double"),
)

DIM_SERVICE_TYPE = keyed_table(
    "dim_service_type",
    Field("service_type_key", "bigint"),
    text("service_code", 10),
    text("service_name", 50),
    text("delivery_speed", 20),
    Field("max_weight_kg", "double"),
    Field("max_length_cm", "double"),
    Field("tracking_included", "boolean"),
    Field("insurance_included", "boolean"),
    Field("signature_required", "boolean"),
)

DIM_PACKAGE_TYPE = keyed_table(
    "dim_package_type",
    Field("package_type_key", "bigint"),
    text("package_code", 10),
    text("package_name", 50),
    text("category", 20),
    Field("max_weight_kg", "double"),
    text("max_dimensions_cm", 30),
    Field("is_fragile", "boolean"),
    Field("requires_cooling", "boolean"),
)

DIM_STATUS = keyed_table(
    "dim_status",
    Field("status_key", "bigint"),
    text("status_code", 10),
    text("status_name", 50),
    text("status_category", 30),
    Field("is_terminal", "boolean"),
    Field("display_order", "int"),
)

FACT_SHIPMENTS = keyed_table(
    "fact_shipments",
    Field("shipment_key", "bigint"),
    text("tracking_number", 30),
    Field("ship_date_key", "int"),
    Field("delivery_date_key", "int", nullable=True),
    Field("origin_address_key", "bigint"),
    Field("dest_address_key", "bigint"),
    Field("sender_customer_key", "bigint"),
    Field("receiver_customer_key", "bigint"),
    Field("carrier_key", "bigint"),
    Field("service_type_key", "bigint"),
    Field("package_type_key", "bigint"),
    Field("status_key", "bigint"),
    Field("weight_kg", "double"),
    Field("declared_value_usd", "double", nullable=True),
    Field("shipping_cost_usd", "double"),
    Field("insurance_cost_usd", "double", default="0"),
    Field("distance_km", "double"),
    Field("transit_days_planned", "int"),
    Field("transit_days_actual", "int", nullable=True),
    Field("delivery_attempts", "int", default="1"),
    Field("is_return", "boolean", default="false"),
    Field("is_damaged", "boolean", default="false"),
    Field("is_lost", "boolean", default="false"),
    foreign_keys=(
        DIM_DATE.referenced_by("ship_date_key"),
        DIM_DATE.referenced_by("delivery_date_key"),
        DIM_ADDRESS.referenced_by("origin_address_key"),
        DIM_ADDRESS.referenced_by("dest_address_key"),
        DIM_CUSTOMER.referenced_by("sender_customer_key"),
        DIM_CUSTOMER.referenced_by("receiver_customer_key"),
        DIM_CARRIER.referenced_by("carrier_key"),
        DIM_SERVICE_TYPE.referenced_by("service_type_key"),
        DIM_PACKAGE_TYPE.referenced_by("package_type_key"),
        DIM_STATUS.referenced_by("status_key"),
    ),
)

# The code dimensions have unique keys. The other tables may contain exact duplicate rows.
CODE_DIMENSIONS = (DIM_CARRIER, DIM_SERVICE_TYPE, DIM_PACKAGE_TYPE, DIM_STATUS)

# Tables delivered by a source system. The date dimension is generated instead.
SOURCE_TABLES = (DIM_ADDRESS, DIM_CUSTOMER, *CODE_DIMENSIONS, FACT_SHIPMENTS)

TABLES = (DIM_DATE, *SOURCE_TABLES)
