"""Change feed and star snapshot batches, and the logic that loads each into vault tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.dates import day_literal, event_time, timestamp_ntz_literal
from parcelvault.functions.frames import create_literal_df
from parcelvault.functions.keys import hash_key
from parcelvault.model.bookkeeping import loaded_ranges
from parcelvault.model.star import DIM_STATUS
from parcelvault.model.tables import TableSpec
from parcelvault.model.vault import (
    LNK_CUSTOMER_ADDRESS,
    ROLES,
    SAT_SHIPMENT_DELIVERY,
    UNKNOWN_SHIP_DATE,
    Entity,
    Role,
)
from parcelvault.model.vault_types import (
    BUSINESS_KEY,
    EffectivitySatellite,
    Link,
    Satellite,
    VaultTable,
)
from parcelvault.operators.constraints import null_checks
from parcelvault.operators.effectivity import get_event_columns, get_open_intervals
from parcelvault.operators.hot_keys import NO_HOT_KEYS, HotKeys
from parcelvault.operators.hubs_links import (
    LOAD_METADATA_COLUMNS,
    get_first_seen_records,
)
from parcelvault.operators.joins import add_match_flag, lookup
from parcelvault.operators.loaders import BatchStats, LoadResult, load, load_snapshot
from parcelvault.operators.satellites import filter_complete_rows
from parcelvault.operators.snapshots import one_row_per_key
from parcelvault.plans.staging import (
    ENDPOINT_ROLES,
    CUSTOMER_ADDRESS_ROLES,
    resolve_business_keys,
    resolve_customer_address_pairs,
    stage_feed,
    stage_star,
    with_resolved_endpoints,
)
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.scratch import Scratch
from parcelvault.sources.sieves import BloomFilter
from parcelvault.sources.sizes import can_broadcast, is_worth_sifting
from parcelvault.sources.warehouse import Warehouse

Loader = Callable[[VaultTable], LoadResult]


def get_key_source_columns(target: VaultTable) -> list[str]:
    """Return the staged business key columns that the target table requires."""
    match target:
        case Link():
            return target.sources
        case EffectivitySatellite():
            return target.link.sources
    return [BUSINESS_KEY]


@dataclass(frozen=True)
class Batch(ABC):
    """Staged rows of one entity from ``source``; ``inputs`` holds the dimensions they reference.

    ``resolved`` sets ``ties`` to the customer-address pairs that the links need, and sets
    ``row_count`` if the rows are materialized.
    """

    inputs: Inputs
    entity: Entity
    source: TableSpec
    rows: DataFrame
    ties: DataFrame | None = None
    row_count: int | None = None

    def resolved(self, targets: Sequence[VaultTable], scratch: Scratch) -> Self:
        """Return the batch with every business key the targets need, null where unresolved.

        Customer and address keys are kept separately in ``ties`` to avoid shuffling the rows.
        The rows are materialized once for all targets, unless rereading them is just as cheap.
        """
        required_columns = {
            source for target in targets for source in get_key_source_columns(target)
        }
        roles = [role for role in ROLES if role.name in required_columns]
        code_roles = [role for role in roles if role not in ENDPOINT_ROLES]
        resolved_df = resolve_business_keys(self.rows, self.inputs, code_roles)
        if not self._is_costly(targets, roles):
            return replace(self, rows=resolved_df)
        materialized = scratch.pin(resolved_df)
        pairs_df = (
            resolve_customer_address_pairs(materialized.rows, self.inputs, scratch)
            if code_roles != roles
            else None
        )
        return replace(
            self, rows=materialized.rows, ties=pairs_df, row_count=materialized.count
        )

    @abstractmethod
    def loader(
        self, vault: Warehouse, targets: Sequence[VaultTable], scratch: Scratch
    ) -> Loader:
        """Run the setup shared by all targets and return a function that loads one target."""

    @abstractmethod
    def payload_faults(self, satellite: Satellite) -> dict[str, Column]:
        """Return the null checks, by column, that cause a row to be reported for the satellite."""

    def record_as_loaded(self, vault: Warehouse, targets: Sequence[VaultTable]) -> None:
        """Record the load state that later batches need, after all target tables are written."""

    def _is_costly(self, targets: Sequence[VaultTable], roles: Sequence[Role]) -> bool:
        return any(role in ENDPOINT_ROLES for role in roles)

    def _sightings(self, link: Link) -> DataFrame:
        """Return the batch's business keys for a link's members, with load metadata."""
        if link is LNK_CUSTOMER_ADDRESS:
            # Pairs from both endpoints are already combined, so fill only each member's first source.
            null_columns = dict.fromkeys(link.sources, F.lit(None).cast("string"))
            pair_columns = {
                member.sources[0]: F.col(role.name)
                for member, role in zip(link.members, CUSTOMER_ADDRESS_ROLES)
            }
            return self.ties.withColumns(null_columns | pair_columns)
        endpoint_keys = {role.name: role.surrogate for role in ENDPOINT_ROLES}
        resolved_columns = [
            source for source in link.sources if source not in endpoint_keys
        ]
        if resolved_columns == link.sources:
            return self.rows
        return with_resolved_endpoints(
            self._combinations([*resolved_columns, *endpoint_keys.values()]), self.ties
        )

    def _combinations(self, keys: Sequence[str]) -> DataFrame:
        """Return the keys and load metadata of at least the first-seen row per key combination."""
        return self.rows.select(*keys, *LOAD_METADATA_COLUMNS)

    def _with_statuses(self) -> DataFrame:
        keyed_df = self.rows.dropna(subset=[BUSINESS_KEY, "status_code"])
        return lookup(
            keyed_df, self.inputs.read(DIM_STATUS).drop("status_code"), "status_key"
        )


class FeedBatch(Batch):
    """Change records from any number of loads.

    Incomplete records are rejected, since the next change supersedes them.
    """

    @classmethod
    def of(
        cls,
        inputs: Inputs,
        entity: Entity,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> FeedBatch:
        """Create a batch of the entity's changes with ``start <= load_dts < end``."""
        feed_df = stage_feed(inputs, entity)
        if start:
            feed_df = feed_df.where(F.col("load_dts") >= timestamp_ntz_literal(start))
        if end:
            feed_df = feed_df.where(F.col("load_dts") < timestamp_ntz_literal(end))
        return cls(inputs, entity, entity.feed, feed_df)

    @cached_property
    def load_range(self) -> tuple[datetime | None, datetime | None]:
        """The minimum and maximum ``load_dts`` in the batch."""
        return tuple(self.rows.agg(F.min("load_dts"), F.max("load_dts")).first())

    def ranges_loaded_into(
        self, vault: Warehouse
    ) -> dict[str, tuple[datetime, datetime]]:
        """Return each satellite's minimum and maximum ``load_dts`` from this feed's prior batches."""
        control_table = vault.table(loaded_ranges(self.source))
        if not control_table.exists():
            return {}
        by_table = control_table.read().groupBy("table_name")
        ranges = by_table.agg(F.min("first_load_dts"), F.max("last_load_dts")).collect()
        return {name: (first, last) for name, first, last in ranges}

    def loader(
        self, vault: Warehouse, targets: Sequence[VaultTable], scratch: Scratch
    ) -> Loader:
        stats, previous_ranges = (
            BatchStats(is_bulk=not can_broadcast(self.row_count or 0)),
            {},
        )
        if get_historized_targets(targets):
            first_load_dts, _ = self.load_range
            hot_keys = HotKeys.of(self.rows, [BUSINESS_KEY])
            stats = replace(
                stats,
                hot_keys=hot_keys,
                first_day=first_load_dts and first_load_dts.date(),
            )
            previous_ranges = self.ranges_loaded_into(vault)

        def load_table(target: VaultTable) -> LoadResult:
            _, high_watermark = previous_ranges.get(target.name, (None, None))
            return load(
                vault,
                target,
                self.rows_for(target),
                replace(stats, horizon=high_watermark),
            )

        return load_table

    def payload_faults(self, satellite: Satellite) -> dict[str, Column]:
        return null_checks(satellite.payload)

    def record_as_loaded(self, vault: Warehouse, targets: Sequence[VaultTable]) -> None:
        if get_historized_targets(targets) and all(self.load_range):
            bounds = [timestamp.isoformat() for timestamp in self.load_range]
            control_table = vault.table(loaded_ranges(self.source))
            entries = [
                (target.name, *bounds) for target in get_historized_targets(targets)
            ]
            control_table.append(
                create_literal_df(vault.spark, entries, control_table.spec.columns)
            )

    def rows_for(self, target: VaultTable) -> DataFrame:
        """Return the rows of the resolved batch to load into the target table."""
        match target:
            case EffectivitySatellite():
                return self._with_statuses().withColumn("event_time", event_time())
            case Satellite():
                return filter_complete_rows(self.rows, target)
            case Link():
                return self._sightings(target)
        return self.rows

    def _combinations(self, keys: Sequence[str]) -> DataFrame:
        return get_first_seen_records(self.rows, keys)

    def _is_costly(self, targets: Sequence[VaultTable], roles: Sequence[Role]) -> bool:
        return len(targets) > 1 or super()._is_costly(targets, roles)


def get_historized_targets(
    targets: Sequence[VaultTable],
) -> list[Satellite | EffectivitySatellite]:
    """Return the targets whose contents depend on load order."""
    return [
        target
        for target in targets
        if isinstance(target, Satellite | EffectivitySatellite)
    ]


class StarSnapshot(Batch):
    """A full snapshot of a star table, treated as a single load.

    Incomplete rows are kept, since the snapshot is their only source.
    """

    @classmethod
    def of(
        cls, inputs: Inputs, entity: Entity, load_dts: datetime, record_source: str
    ) -> StarSnapshot:
        """Create a snapshot of the current state of the entity's star table."""
        staged_df = stage_star(inputs, entity, load_dts, record_source)
        return cls(inputs, entity, entity.star_table, staged_df)

    def loader(
        self, vault: Warehouse, targets: Sequence[VaultTable], scratch: Scratch
    ) -> Loader:
        keyed_df = self.rows.dropna(subset=BUSINESS_KEY)
        duplicate_key_filter = BloomFilter.of_repeated(keyed_df, [BUSINESS_KEY]).pinned(
            scratch
        )
        stats = BatchStats(NO_HOT_KEYS, repeated=duplicate_key_filter, is_bulk=True)

        def deduplicate(df: DataFrame) -> DataFrame:
            is_reused = self.entity.feed and any(
                isinstance(table, Satellite) for table in targets
            )
            return (
                scratch.pin(one_row_per_key(df)).rows
                if is_reused
                else one_row_per_key(df)
            )

        deduplicated_df = duplicate_key_filter.divert(
            keyed_df, [BUSINESS_KEY], deduplicate
        )

        def load_table(target: VaultTable) -> LoadResult:
            match target:
                case Link():
                    return load(vault, target, self._sightings(target), stats)
                case EffectivitySatellite():
                    events_df = self._events(
                        vault, target, duplicate_key_filter, scratch
                    )
                    return load(
                        vault,
                        target,
                        events_df,
                        BatchStats(NO_HOT_KEYS, is_unique=True),
                    )
            if target is SAT_SHIPMENT_DELIVERY:
                ship_date = F.coalesce("ship_date", day_literal(UNKNOWN_SHIP_DATE))
                return load_snapshot(
                    vault,
                    target,
                    deduplicated_df.withColumn("ship_date", ship_date),
                    stats,
                )
            return load_snapshot(vault, target, deduplicated_df, stats)

        return load_table

    def payload_faults(self, satellite: Satellite) -> dict[str, Column]:
        return (
            {"ship_date": F.isnull("ship_date")}
            if satellite is SAT_SHIPMENT_DELIVERY
            else {}
        )

    def _events(
        self,
        vault: Warehouse,
        effectivity: EffectivitySatellite,
        duplicate_key_filter: BloomFilter,
        scratch: Scratch,
    ) -> DataFrame:
        """Return one event per shipment whose current status is not yet reflected in the vault.

        The star schema has no status timestamps. A shipment's first event uses its delivery date,
        falling back to its ship date, capped at ``load_dts``. Later events use ``load_dts``.
        """
        initial_event_time = F.least(
            F.coalesce("delivery_date", "ship_date").cast("timestamp_ntz"), "load_dts"
        )
        latest_df = duplicate_key_filter.divert(
            self._with_statuses(), [BUSINESS_KEY], one_row_per_key
        )
        events_df = latest_df.withColumn("event_time", initial_event_time).select(
            get_event_columns(effectivity)
        )
        table = vault.table(effectivity.table)
        link_key = effectivity.link.table.key
        if not table.exists():
            return events_df

        open_links_df = get_open_intervals(table.read(since=date.max)).select(link_key)
        new_events_df = events_df.join(
            open_links_df,
            hash_key(*effectivity.link.sources) == F.col(link_key),
            "anti",
        )
        adjusted_event_time = F.when(F.col("was_seen"), F.col("load_dts")).otherwise(
            F.col("event_time")
        )
        event_log = vault.table(effectivity.event_log)
        with event_log.counterparts(
            new_events_df, [BUSINESS_KEY], sift_if=is_worth_sifting
        ) as (new_events_df, logged_df):
            seen_keys_df = logged_df.select(BUSINESS_KEY).distinct()
            new_events_df = add_match_flag(
                new_events_df, BUSINESS_KEY, seen_keys_df, "was_seen"
            )
            return scratch.pin(
                new_events_df.withColumn("event_time", adjusted_event_time).drop(
                    "was_seen"
                )
            ).rows
