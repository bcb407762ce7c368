"""Schemas for the star schema's raw inputs and the Data Vault's change feeds.

The constraints define a valid row. Incoming rows may violate any of them, and any row may be
delivered more than once.
"""

from parcelvault.model.star import DIM_ADDRESS, DIM_CUSTOMER, FACT_SHIPMENTS
from parcelvault.model.tables import Field, TableSpec, keyed_table, text

SHIPMENT_BOOKINGS = keyed_table(
    "shipment_bookings",
    *FACT_SHIPMENTS.pick("shipment_key", "tracking_number"),
    Field("ship_date", "date"),
    *FACT_SHIPMENTS.pick(
        "origin_address_key",
        "dest_address_key",
        "sender_customer_key",
        "receiver_customer_key",
        "carrier_key",
        "service_type_key",
        "package_type_key",
        "status_key",
    ),
    Field("status_date", "date", nullable=True),
    *FACT_SHIPMENTS.pick(
        "weight_kg", "declared_value_usd", "distance_km", "delivery_attempts"
    ),
)

MANIFEST_LINES = keyed_table(
    "manifest_lines",
    Field("line_id", "bigint"),
    Field("file_name", "string"),
    Field("line_number", "int"),
    Field("load_dts", "timestamp_ntz"),
    Field("raw_line", "string", nullable=True),
)

# The semicolon-separated fields of a manifest line, in order.
MANIFEST_FIELDS = (
    text("tracking_number", 30),
    Field("ship_date", "date"),
    text("sender_id", 20),
    text("receiver_id", 20),
    text("carrier_code", 10),
    text("service_code", 10),
    Field("weight_kg", "double"),
    Field("declared_value_usd", "double", nullable=True),
    Field("distance_km", "double"),
)

_CHANGE_HEADER = (
    Field("update_id", "bigint"),
    Field("load_dts", "timestamp_ntz"),
    Field("record_source", "string"),
    Field("changed_at", "timestamp_ntz", nullable=True),
)

CUSTOMER_UPDATES = keyed_table(
    "customer_updates", *_CHANGE_HEADER, *DIM_CUSTOMER.fields[1:]
)
ADDRESS_UPDATES = keyed_table(
    "address_updates", *_CHANGE_HEADER, *DIM_ADDRESS.fields[1:]
)
SHIPMENT_UPDATES = keyed_table(
    "shipment_updates", *_CHANGE_HEADER, *FACT_SHIPMENTS.fields
)

CHANGE_FEEDS = (CUSTOMER_UPDATES, ADDRESS_UPDATES, SHIPMENT_UPDATES)

TABLES = (SHIPMENT_BOOKINGS, MANIFEST_LINES, *CHANGE_FEEDS)


def get_image_fields(feed: TableSpec) -> tuple[Field, ...]:
    """Return the row image fields of a change feed, excluding the CDC header."""
    return feed.fields[len(_CHANGE_HEADER) :]
