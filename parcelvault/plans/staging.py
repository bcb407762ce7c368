"""Staging: add business keys and load metadata to source rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.dates import date_from_key, event_time, timestamp_ntz_literal
from parcelvault.functions.frames import record
from parcelvault.functions.keys import to_hex, business_key
from parcelvault.model.star import CODE_DIMENSIONS, DIM_STATUS
from parcelvault.model.vault import (
    ADDRESS,
    CUSTOMER,
    DESTINATION,
    ORIGIN,
    RECEIVER,
    ROLES,
    SENDER,
    SHIPMENT,
    Entity,
    Role,
)
from parcelvault.model.vault_types import BUSINESS_KEY, Link
from parcelvault.operators.hubs_links import (
    LOAD_METADATA_COLUMNS,
    get_first_seen_records,
)
from parcelvault.operators.joins import lookup
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.scratch import Scratch
from parcelvault.sources.sieves import BloomFilter
from parcelvault.sources.sizes import can_broadcast, is_large, is_worth_sifting

# The star schema has no load metadata, so its load timestamp defaults to the start of the feeds.
STAR_LOAD_DTS = datetime(2026, 1, 1)
STAR_SOURCE = "star"

# Orders the changes to a record by event time, regardless of arrival order.
EVENT_ORDER = ("event_time", "update_id")

CUSTOMER_ADDRESS_ROLES = (
    Role("customer_id", "customer", CUSTOMER),
    Role("address_bk", "address", ADDRESS),
)

# The two endpoints of a shipment, each a (customer, address) pair.
_ENDPOINTS = ((SENDER, ORIGIN), (RECEIVER, DESTINATION))
ENDPOINT_ROLES = tuple(role for endpoint in _ENDPOINTS for role in endpoint)

_CUSTOMER_ADDRESS_KEY = tuple(role.surrogate for role in CUSTOMER_ADDRESS_ROLES)


def with_load_metadata(
    df: DataFrame, load_dts: datetime, record_source: str
) -> DataFrame:
    """Add a constant load timestamp and record source to every row.

    The timestamp is passed in because the current time would differ across tables and retries.
    """
    return df.withColumns(
        {
            "load_dts": timestamp_ntz_literal(load_dts),
            "record_source": F.lit(record_source),
        }
    )


def with_decoded_dates(shipments: DataFrame) -> DataFrame:
    """Add ``ship_date`` and ``delivery_date``, decoded from their date keys.

    Joining the date dimension instead would lose dates beyond its range.
    """
    date_columns = ("ship_date", "delivery_date")
    return shipments.withColumns(
        {name: date_from_key(F.col(f"{name}_key")) for name in date_columns}
    )


def stage_rows(df: DataFrame, entity: Entity) -> DataFrame:
    """Add the business key (null if missing), leaving the source columns unchanged."""
    staged_df = df.withColumn(BUSINESS_KEY, business_key(*entity.key_columns))
    return with_decoded_dates(staged_df) if entity is SHIPMENT else staged_df


def stage_feed(inputs: Inputs, entity: Entity) -> DataFrame:
    """Read and stage the entity's full change feed."""
    return stage_rows(inputs.read(entity.feed), entity)


def stage_star(
    inputs: Inputs,
    entity: Entity,
    load_dts: datetime = STAR_LOAD_DTS,
    record_source: str = STAR_SOURCE,
) -> DataFrame:
    """Stage the entity's star table as a single load; the highest surrogate key counts as latest."""
    df = inputs.read(entity.star_table).withColumn(
        "update_id", F.col(entity.star_table.key)
    )
    return stage_rows(with_load_metadata(df, load_dts, record_source), entity)


@contextmanager
def dimensions_for(
    shipments: DataFrame, inputs: Inputs, roles: Sequence[Role] = ROLES
) -> Iterator[Inputs]:
    """Yield the inputs with each large dimension pruned to the rows the shipments reference.

    A dimension is pruned only if the referenced keys are few enough to broadcast. A small batch
    then scans the dimension once instead of shuffling it for every lookup.
    """
    with Scratch(inputs.spark) as scratch:
        for dimension in {role.dimension for role in roles}.difference(CODE_DIMENSIONS):
            dimension_df = inputs.read(dimension)
            if not is_large(dimension_df):
                continue
            foreign_keys = F.array(
                [role.surrogate for role in roles if role.dimension is dimension]
            )
            referenced_keys = scratch.pin(
                shipments.select(
                    F.explode(foreign_keys).alias(dimension.key)
                ).distinct()
            )
            if can_broadcast(referenced_keys.count):
                dimension_df = dimension_df.join(
                    F.broadcast(referenced_keys.rows), dimension.key, "semi"
                )
                inputs = inputs.substituting(dimension, scratch.pin(dimension_df).rows)
        yield inputs


def get_business_key_mapping(inputs: Inputs, entity: Entity) -> DataFrame:
    """Return a dimension's distinct (surrogate key, business key) pairs, excluding nulls."""
    dimension = entity.star_table
    mapping_df = (
        stage_rows(inputs.read(dimension), entity)
        .select(dimension.key, BUSINESS_KEY)
        .dropna()
    )
    return mapping_df if dimension in CODE_DIMENSIONS else mapping_df.distinct()


def resolve_business_keys(
    shipments: DataFrame,
    inputs: Inputs,
    roles: Sequence[Role] = ROLES,
    how: str = "left",
) -> DataFrame:
    """Add each role's business key. Unmatched rows get null, or are dropped by an ``inner`` join."""
    key_mappings = {
        entity: get_business_key_mapping(inputs, entity)
        for entity in {role.entity for role in roles}
    }
    for role in roles:
        mapping_df = key_mappings[role.entity].toDF(role.surrogate, role.name)
        shipments = lookup(shipments, mapping_df, role.surrogate, how)
    return shipments


def resolve_customer_address_pairs(
    shipments: DataFrame, inputs: Inputs, scratch: Scratch
) -> DataFrame:
    """Return the first-seen record of each customer-address pair, with both business keys.

    The large dimensions are joined only to these distinct pairs, never to the shipments.
    """
    pairs_df = get_first_seen_records(
        extract_customer_address_pairs(shipments, *LOAD_METADATA_COLUMNS),
        _CUSTOMER_ADDRESS_KEY,
    )
    materialized_df = scratch.pin(pairs_df).rows
    with dimensions_for(
        materialized_df, inputs, CUSTOMER_ADDRESS_ROLES
    ) as pruned_inputs:
        return scratch.pin(
            resolve_business_keys(
                materialized_df, pruned_inputs, CUSTOMER_ADDRESS_ROLES
            )
        ).rows


def with_resolved_endpoints(shipments: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Add the business keys of the ``ENDPOINT_ROLES``, dropping rows where any is missing."""
    for endpoint in _ENDPOINTS:
        surrogate_keys = [role.surrogate for role in endpoint]
        mapping_df = pairs_df.select(
            *_CUSTOMER_ADDRESS_KEY, *(role.name for role in CUSTOMER_ADDRESS_ROLES)
        ).dropna()
        mapping_df = mapping_df.toDF(*surrogate_keys, *(role.name for role in endpoint))
        shipments = lookup(shipments, mapping_df, surrogate_keys, "inner")
    return shipments


def unresolved_flag_name(role_name: str) -> str:
    """Return the name of the flag column that ``flag_unresolved_endpoints`` adds for a role."""
    return f"{role_name}_is_unresolved"


def flag_unresolved_endpoints(
    shipments: DataFrame, pairs_df: DataFrame, keep: Column
) -> DataFrame:
    """Add a flag for each of the ``ENDPOINT_ROLES`` that is true if its business key is missing.

    Rows with no flag set may be filtered out unless they satisfy ``keep``.
    """
    null_key_checks = [F.isnull(role.name) for role in CUSTOMER_ADDRESS_ROLES]
    unresolved_df = pairs_df.where(F.greatest(*null_key_checks))
    bloom_filter = (
        BloomFilter.of(unresolved_df, _CUSTOMER_ADDRESS_KEY)
        if is_worth_sifting(shipments)
        else BloomFilter()
    )
    match_columns = ("_at_origin", "_at_destination")
    for endpoint, match_column in zip(_ENDPOINTS, match_columns):
        shipments = bloom_filter.flagged(
            shipments, [role.surrogate for role in endpoint], match_column
        )
    shipments = shipments.where(keep | F.greatest(*match_columns)).drop(*match_columns)
    for endpoint in _ENDPOINTS:
        # Joining on a struct is null-safe: a pair matches even if one of its keys is null.
        join_key = F.struct(
            *(
                F.col(role.surrogate).alias(key)
                for role, key in zip(endpoint, _CUSTOMER_ADDRESS_KEY)
            )
        )
        flags_df = unresolved_df.select(
            F.struct(*_CUSTOMER_ADDRESS_KEY), *null_key_checks
        )
        flags_df = flags_df.toDF(
            "_tie", *(unresolved_flag_name(role.name) for role in endpoint)
        )
        shipments = lookup(
            shipments.withColumn("_tie", join_key), flags_df, "_tie"
        ).drop("_tie")
    return shipments


def get_link_roles(link: Link) -> list[Role]:
    """Return the roles that must be resolved to load a link."""
    return [role for role in ROLES if role.name in link.sources]


def stage_link_keys(shipments: DataFrame, inputs: Inputs, link: Link) -> DataFrame:
    """Return the business keys of a link's members, with load metadata, from staged shipments.

    A shipment appears many times with the same parties, so rows are deduplicated to the first-seen
    record per surrogate key combination before being joined to a large dimension.
    """
    roles = get_link_roles(link)
    if any(role.dimension not in CODE_DIMENSIONS for role in roles):
        surrogate_keys = {role.name: role.surrogate for role in roles}
        shipments = get_first_seen_records(
            shipments, [surrogate_keys.get(key, key) for key in link.sources]
        )
    return resolve_business_keys(shipments, inputs, roles)


def extract_customer_address_pairs(shipments: DataFrame, *columns: str) -> DataFrame:
    """Unpivot the sender-origin and receiver-destination pairs into ``CUSTOMER_ADDRESS_ROLES``."""
    pairs = (
        record(
            customer=F.col(customer_role.surrogate),
            address=F.col(address_role.surrogate),
        )
        for customer_role, address_role in _ENDPOINTS
    )
    return shipments.select(F.inline(F.array(*pairs)), *columns)


def extract_status_events(updates_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Return the shipment updates that have a tracking number and a known status.

    The result includes the normalized tracking number, ``event_time``, and the status columns as
    stored in the dimension.
    """
    events_df = updates_df.withColumns(
        {"tracking_number": business_key("tracking_number"), "event_time": event_time()}
    )
    keyed_df = events_df.dropna(subset="tracking_number")
    return lookup(keyed_df, inputs.read(DIM_STATUS), "status_key", "inner")


def with_hex_hashes(df: DataFrame) -> DataFrame:
    """Convert the 16-byte hash columns of vault rows to hex strings."""
    return df.withColumns(
        {name: to_hex(name) for name, dtype in df.dtypes if dtype == "binary"}
    )
