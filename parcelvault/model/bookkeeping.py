"""Bookkeeping tables maintained by batch and streaming loads. A vault reset also truncates them."""

from parcelvault.model import star
from parcelvault.model.feeds import CHANGE_FEEDS, CUSTOMER_UPDATES
from parcelvault.model.tables import REJECT_REASON, Field, TableSpec, keyed_table
from parcelvault.model.vault import (
    HUB_ADDRESS,
    HUB_CUSTOMER,
    SAT_CUSTOMER_BUSINESS,
    SAT_SHIPMENT_STATUS_EFF,
)
from parcelvault.model.vault_types import BUSINESS_KEY


def vault_rejects(source: TableSpec) -> TableSpec:
    """Define a source's rejects table, with one row per source row and rejecting ``table_name``."""
    fields = (*source.fields, Field("table_name", "string"), REJECT_REASON)
    return TableSpec(f"vault_rejects_{source.name}", fields, (source.key, "table_name"))


def loaded_ranges(feed: TableSpec) -> TableSpec:
    """Define the table of load timestamp ranges per satellite for each completed feed batch."""
    range_fields = (
        Field(name, "timestamp_ntz") for name in ("first_load_dts", "last_load_dts")
    )
    return TableSpec(
        f"vault_loads_{feed.name}", (Field("table_name", "string"), *range_fields)
    )


CUSTOMER_ADDRESSES = TableSpec(
    "customer_addresses",
    (
        HUB_CUSTOMER.business_key,
        HUB_ADDRESS.business_key,
        Field("first_seen", "timestamp_ntz"),
        Field("last_seen", "timestamp_ntz"),
    ),
    primary_key=("customer_id", "address_bk"),
)

# All rows accepted by the stream. Unchanged resends are retained because a late-arriving row can
# turn a resend into a real change.
RECEIVED_CUSTOMER_BUSINESS = keyed_table(
    "received_customer_business",
    *CUSTOMER_UPDATES.pick("update_id", "load_dts", "record_source"),
    Field(BUSINESS_KEY, "string"),
    *SAT_CUSTOMER_BUSINESS.payload,
)

BOOKKEEPING_SPECS = (
    SAT_SHIPMENT_STATUS_EFF.event_log,
    CUSTOMER_ADDRESSES,
    RECEIVED_CUSTOMER_BUSINESS,
    *map(vault_rejects, (*star.TABLES, *CHANGE_FEEDS)),
    *map(loaded_ranges, CHANGE_FEEDS),
)
