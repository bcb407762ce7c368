"""Build the shipment mart from the vault, and reconcile the vault against the source fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.frames import union_all
from parcelvault.functions.keys import hash_key
from parcelvault.model.star import FACT_SHIPMENTS
from parcelvault.model.tables import Field, TableSpec, names, text
from parcelvault.model.vault import (
    HUB_SHIPMENT,
    HUBS,
    LNK_SHIPMENT,
    LNK_SHIPMENT_STATUS,
    SAT_SHIPMENT_STATUS_EFF,
    SHIPMENT,
    SHIPMENT_SATELLITES,
)
from parcelvault.model.vault_types import BUSINESS_KEY
from parcelvault.operators.effectivity import get_open_intervals
from parcelvault.operators.history import current_rows
from parcelvault.operators.hot_keys import HotKeys
from parcelvault.operators.joins import add_match_flag, lookup
from parcelvault.plans.staging import resolve_business_keys, stage_rows
from parcelvault.plans.vault.migration import get_or_migrate_vault
from parcelvault.plans.vault.reading import hub_keys, stored_versions
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.warehouse import Warehouse

_SHIPMENT_HASH_KEY = HUB_SHIPMENT.table.key
_PARTY_MEMBERS = LNK_SHIPMENT.members[1:]
_PAYLOAD_COLUMNS = [
    name for satellite in SHIPMENT_SATELLITES for name in names(satellite.payload)
]

_MART_KEY = (
    HUB_SHIPMENT.business_key,
    *(
        text(member.sources[0], member.parent.business_key.max_length)
        for member in _PARTY_MEMBERS
    ),
)
MART_SHIPMENTS = TableSpec(
    "mart_shipments",
    (
        *_MART_KEY,
        text("status_code", 10, nullable=True),
        Field("ship_date", "date", nullable=True),
        Field("delivery_date", "date", nullable=True),
        *FACT_SHIPMENTS.fields[FACT_SHIPMENTS.columns.index("weight_kg") :],
    ),
    primary_key=tuple(names(_MART_KEY)),
)


def get_current_shipments(vault: Warehouse) -> DataFrame:
    """Join the shipment hub to the current version of each of its three satellites."""
    shipments_df = (
        vault.table(HUB_SHIPMENT.table)
        .read()
        .select(_SHIPMENT_HASH_KEY, "tracking_number")
    )
    for satellite in SHIPMENT_SATELLITES:
        current_df = current_rows(stored_versions(vault, satellite, since=date.max))
        payload_df = current_df.select(_SHIPMENT_HASH_KEY, *names(satellite.payload))
        shipments_df = shipments_df.join(payload_df, _SHIPMENT_HASH_KEY, "left")
    return shipments_df


def get_current_statuses(vault: Warehouse) -> DataFrame:
    """Return each shipment's hash key and the status code of its single open effectivity interval."""
    open_intervals_df = get_open_intervals(
        vault.table(SAT_SHIPMENT_STATUS_EFF.table).read()
    )
    link_df = vault.table(LNK_SHIPMENT_STATUS.table).read()
    active_links_df = link_df.join(
        open_intervals_df, LNK_SHIPMENT_STATUS.table.key, "semi"
    )
    return active_links_df.select(_SHIPMENT_HASH_KEY, "status_code")


def build_shipment_mart(vault: Warehouse) -> DataFrame:
    """Build one denormalized row per shipment link row, with hash keys resolved to business keys."""
    link_df = vault.table(LNK_SHIPMENT.table).read()
    hot_keys = HotKeys.of(link_df, [_SHIPMENT_HASH_KEY])
    for member in _PARTY_MEMBERS:
        keys_df = hub_keys(vault, member.parent).toDF(member.column, *member.sources)
        link_df = lookup(link_df, keys_df, member.column)
    shipments_df = get_current_shipments(vault).join(
        get_current_statuses(vault), _SHIPMENT_HASH_KEY, "left"
    )
    # A plain join reuses the shipments' partitioning. Hot keys need a join that splits skewed partitions.
    splits = zip(
        hot_keys.split(link_df, [_SHIPMENT_HASH_KEY]), (DataFrame.join, lookup)
    )
    joined_dfs = (
        join_fn(df, shipments_df, _SHIPMENT_HASH_KEY, "left")
        for df, join_fn in splits
        if df is not None
    )
    return union_all(joined_dfs).select(MART_SHIPMENTS.columns)


def vault_to_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a denormalized shipment mart from the vault alone and write it to the same warehouse.

    If the target has no vault yet, the star schema is migrated into it first.
    """
    required_tables = [*HUBS, LNK_SHIPMENT, LNK_SHIPMENT_STATUS, *SHIPMENT_SATELLITES]
    vault = get_or_migrate_vault(
        Inputs(spark, data_dir), target, [*required_tables, SAT_SHIPMENT_STATUS_EFF]
    )
    return vault.table(MART_SHIPMENTS).replace(build_shipment_mart(vault)).rows


def find_unrecoverable_shipments(inputs: Inputs, vault: Warehouse) -> DataFrame:
    """Return the fact rows the vault cannot fully reconstruct, with the first applicable reason."""
    fact_df = resolve_business_keys(
        stage_rows(inputs.distinct(FACT_SHIPMENTS), SHIPMENT), inputs
    )
    links = (LNK_SHIPMENT, LNK_SHIPMENT_STATUS)
    star_df = fact_df.select(
        "shipment_key",
        "tracking_number",
        F.struct(*_PAYLOAD_COLUMNS).alias("in_star"),
        hash_key(BUSINESS_KEY).alias(_SHIPMENT_HASH_KEY),
        *(hash_key(*link.sources).alias(link.table.key) for link in links),
    )
    for link in links:
        link_keys_df = vault.table(link.table).read().select(link.table.key)
        star_df = add_match_flag(star_df, link.table.key, link_keys_df, link.name)
    vault_df = get_current_shipments(vault).select(
        _SHIPMENT_HASH_KEY, F.struct(*_PAYLOAD_COLUMNS).alias("in_vault")
    )

    reason = (
        F.when(F.isnull("in_vault"), "no_hub")
        .when(~F.col(LNK_SHIPMENT.name), "no_link")
        .when(~F.col(LNK_SHIPMENT_STATUS.name), "no_status")
        .when(F.col("in_star") != F.col("in_vault"), "payload_differs")
    )
    comparison_df = lookup(star_df, vault_df, _SHIPMENT_HASH_KEY).withColumn(
        "reason", reason
    )
    return comparison_df.select("shipment_key", "tracking_number", "reason").dropna(
        subset="reason"
    )


def vault_star_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List the fact rows that the vault cannot reconstruct. An existing vault is not modified.

    If the target has no vault yet, the star schema is migrated into it first.
    """
    inputs = Inputs(spark, data_dir)
    required_tables = [
        HUB_SHIPMENT,
        LNK_SHIPMENT,
        LNK_SHIPMENT_STATUS,
        *SHIPMENT_SATELLITES,
    ]
    return find_unrecoverable_shipments(
        inputs, get_or_migrate_vault(inputs, target, required_tables)
    )
