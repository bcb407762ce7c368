"""Data Vault model of the delivery network and its key mappings to the star schema."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from parcelvault.model.feeds import ADDRESS_UPDATES, CUSTOMER_UPDATES, SHIPMENT_UPDATES
from parcelvault.model.star import (
    DIM_ADDRESS,
    DIM_CARRIER,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PACKAGE_TYPE,
    DIM_SERVICE_TYPE,
    DIM_STATUS,
    FACT_SHIPMENTS,
)
from parcelvault.model.tables import Field, TableSpec, text
from parcelvault.model.vault_types import (
    BUSINESS_KEY,
    EffectivitySatellite,
    Hub,
    Link,
    LinkMember,
    Reference,
    Satellite,
    VaultTable,
)

REF_STATUS = Reference("ref_status", DIM_STATUS.fields[1:])
REF_DATE = Reference("ref_date", DIM_DATE.fields)

HUB_SHIPMENT = Hub("hub_shipment", FACT_SHIPMENTS.field("tracking_number"))
HUB_CUSTOMER = Hub("hub_customer", DIM_CUSTOMER.field("customer_id"))
HUB_ADDRESS = Hub("hub_address", text("address_bk", 270))
HUB_CARRIER = Hub("hub_carrier", DIM_CARRIER.field("carrier_code"))
HUB_SERVICE_TYPE = Hub("hub_service_type", DIM_SERVICE_TYPE.field("service_code"))
HUB_PACKAGE_TYPE = Hub("hub_package_type", DIM_PACKAGE_TYPE.field("package_code"))

_SHIPMENT = LinkMember("hub_shipment_hk", HUB_SHIPMENT, (BUSINESS_KEY,))
_CARRIER = LinkMember("hub_carrier_hk", HUB_CARRIER, ("carrier_code",))
_SERVICE = LinkMember("hub_service_type_hk", HUB_SERVICE_TYPE, ("service_code",))

LNK_SHIPMENT = Link(
    "lnk_shipment",
    (
        _SHIPMENT,
        LinkMember("hub_customer_sender_hk", HUB_CUSTOMER, ("sender_id",)),
        LinkMember("hub_customer_receiver_hk", HUB_CUSTOMER, ("receiver_id",)),
        _CARRIER,
        _SERVICE,
        LinkMember("hub_package_type_hk", HUB_PACKAGE_TYPE, ("package_code",)),
        LinkMember("hub_address_origin_hk", HUB_ADDRESS, ("origin_address_bk",)),
        LinkMember("hub_address_dest_hk", HUB_ADDRESS, ("dest_address_bk",)),
    ),
)

# Each shipment yields two link rows: (sender, origin) and (receiver, destination).
LNK_CUSTOMER_ADDRESS = Link(
    "lnk_customer_address",
    (
        LinkMember("hub_customer_hk", HUB_CUSTOMER, ("sender_id", "receiver_id")),
        LinkMember(
            "hub_address_hk", HUB_ADDRESS, ("origin_address_bk", "dest_address_bk")
        ),
    ),
)

LNK_CARRIER_SERVICE = Link("lnk_carrier_service", (_CARRIER, _SERVICE))

LNK_SHIPMENT_STATUS = Link(
    "lnk_shipment_status",
    (_SHIPMENT, LinkMember("status_code", REF_STATUS, ("status_code",))),
)

SAT_SHIPMENT_DETAILS = Satellite(
    "sat_shipment_details",
    HUB_SHIPMENT,
    FACT_SHIPMENTS.pick(
        "weight_kg",
        "declared_value_usd",
        "distance_km",
        "transit_days_planned",
        "is_return",
        "is_damaged",
        "is_lost",
    ),
)

SAT_SHIPMENT_FINANCIALS = Satellite(
    "sat_shipment_financials",
    HUB_SHIPMENT,
    FACT_SHIPMENTS.pick("shipping_cost_usd", "insurance_cost_usd"),
)

# Sentinel for invalid snapshot ship dates, since the column is NOT NULL. Readers map it to null.
UNKNOWN_SHIP_DATE = date.min

SAT_SHIPMENT_DELIVERY = Satellite(
    "sat_shipment_delivery",
    HUB_SHIPMENT,
    (
        Field("ship_date", "date"),
        Field("delivery_date", "date", nullable=True),
        *FACT_SHIPMENTS.pick("transit_days_actual", "delivery_attempts"),
    ),
)

SAT_CUSTOMER_DETAILS = Satellite(
    "sat_customer_details",
    HUB_CUSTOMER,
    DIM_CUSTOMER.pick("first_name", "last_name", "customer_type", "email", "phone"),
)

SAT_CUSTOMER_BUSINESS = Satellite(
    "sat_customer_business",
    HUB_CUSTOMER,
    DIM_CUSTOMER.pick("company_name", "registration_date", "loyalty_tier"),
)

SAT_ADDRESS_DETAILS = Satellite(
    "sat_address_details",
    HUB_ADDRESS,
    DIM_ADDRESS.pick(
        "street_line1",
        "street_line2",
        "city",
        "state_province",
        "postal_code",
        "country",
        "address_type",
        "region",
    ),
)

SAT_ADDRESS_GEO = Satellite(
    "sat_address_geo", HUB_ADDRESS, DIM_ADDRESS.pick("latitude", "longitude")
)

SAT_CARRIER_DETAILS = Satellite(
    "sat_carrier_details",
    HUB_CARRIER,
    DIM_CARRIER.pick("carrier_name", "carrier_type", "headquarters"),
)

SAT_CARRIER_OPERATIONS = Satellite(
    "sat_carrier_operations", HUB_CARRIER, DIM_CARRIER.pick("fleet_size", "rating")
)

SAT_SERVICE_TYPE = Satellite(
    "sat_service_type", HUB_SERVICE_TYPE, DIM_SERVICE_TYPE.fields[2:]
)

SAT_PACKAGE_TYPE = Satellite(
    "sat_package_type", HUB_PACKAGE_TYPE, DIM_PACKAGE_TYPE.fields[2:]
)

SAT_SHIPMENT_STATUS_EFF = EffectivitySatellite(
    "sat_shipment_status_eff",
    LNK_SHIPMENT_STATUS,
    DIM_STATUS.pick("status_category", "is_terminal"),
)

HUBS = (
    HUB_SHIPMENT,
    HUB_CUSTOMER,
    HUB_ADDRESS,
    HUB_CARRIER,
    HUB_SERVICE_TYPE,
    HUB_PACKAGE_TYPE,
)
LINKS = (LNK_SHIPMENT, LNK_CUSTOMER_ADDRESS, LNK_CARRIER_SERVICE, LNK_SHIPMENT_STATUS)
SHIPMENT_SATELLITES = (
    SAT_SHIPMENT_DETAILS,
    SAT_SHIPMENT_FINANCIALS,
    SAT_SHIPMENT_DELIVERY,
)
CUSTOMER_SATELLITES = (SAT_CUSTOMER_DETAILS, SAT_CUSTOMER_BUSINESS)
ADDRESS_SATELLITES = (SAT_ADDRESS_DETAILS, SAT_ADDRESS_GEO)


@dataclass(frozen=True)
class Entity:
    """A source entity with its star schema table, business key columns and target vault tables."""

    star_table: TableSpec
    key_columns: tuple[str, ...]
    targets: tuple[VaultTable, ...]
    feed: TableSpec | None = None


SHIPMENT = Entity(
    FACT_SHIPMENTS,
    ("tracking_number",),
    (SAT_SHIPMENT_STATUS_EFF, *LINKS, *SHIPMENT_SATELLITES, HUB_SHIPMENT),
    SHIPMENT_UPDATES,
)
CUSTOMER = Entity(
    DIM_CUSTOMER,
    ("customer_id",),
    (HUB_CUSTOMER, *CUSTOMER_SATELLITES),
    CUSTOMER_UPDATES,
)
# street_line2 is not part of the business key, so all units in a building share one hub row.
ADDRESS = Entity(
    DIM_ADDRESS,
    ("street_line1", "postal_code", "country"),
    (HUB_ADDRESS, *ADDRESS_SATELLITES),
    ADDRESS_UPDATES,
)
CARRIER = Entity(
    DIM_CARRIER,
    ("carrier_code",),
    (HUB_CARRIER, SAT_CARRIER_DETAILS, SAT_CARRIER_OPERATIONS),
)
SERVICE = Entity(
    DIM_SERVICE_TYPE, ("service_code",), (HUB_SERVICE_TYPE, SAT_SERVICE_TYPE)
)
PACKAGE = Entity(
    DIM_PACKAGE_TYPE, ("package_code",), (HUB_PACKAGE_TYPE, SAT_PACKAGE_TYPE)
)
STATUS = Entity(DIM_STATUS, ("status_code",), (REF_STATUS,))
DAY = Entity(DIM_DATE, ("date_key",), (REF_DATE,))

ENTITIES = (SHIPMENT, CUSTOMER, ADDRESS, CARRIER, SERVICE, PACKAGE, STATUS, DAY)

TABLES = tuple(target for entity in ENTITIES for target in entity.targets)

HUB_SATELLITES = tuple(table for table in TABLES if isinstance(table, Satellite))

# Tables updated by the change feeds. All others are loaded only from the star schema.
CHANGE_FEED_TARGETS = tuple(
    target for entity in ENTITIES if entity.feed for target in entity.targets
)


def get_entities_for_tables(tables: Collection[VaultTable]) -> list[Entity]:
    """Return the entities required to load the given vault tables."""
    return [entity for entity in ENTITIES if not set(entity.targets).isdisjoint(tables)]


@dataclass(frozen=True)
class Role:
    """A dimension role that maps a shipment's surrogate key to its staged business key column."""

    name: str
    surrogate: str
    entity: Entity

    @property
    def dimension(self) -> TableSpec:
        return self.entity.star_table


SENDER = Role("sender_id", "sender_customer_key", CUSTOMER)
RECEIVER = Role("receiver_id", "receiver_customer_key", CUSTOMER)
CARRIER_ROLE = Role("carrier_code", "carrier_key", CARRIER)
SERVICE_ROLE = Role("service_code", "service_type_key", SERVICE)
PACKAGE_ROLE = Role("package_code", "package_type_key", PACKAGE)
ORIGIN = Role("origin_address_bk", "origin_address_key", ADDRESS)
DESTINATION = Role("dest_address_bk", "dest_address_key", ADDRESS)
STATUS_ROLE = Role("status_code", "status_key", STATUS)

# Dimension roles that are members of the shipment link.
PARTY_ROLES = (
    SENDER,
    RECEIVER,
    CARRIER_ROLE,
    SERVICE_ROLE,
    PACKAGE_ROLE,
    ORIGIN,
    DESTINATION,
)

ROLES = (*PARTY_ROLES, STATUS_ROLE)
