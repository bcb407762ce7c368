"""Load staged rows into Data Vault tables.

Every load compares its input with the stored table and writes only the delta. Loads are therefore
idempotent, safe to retry after a partial failure, and can run in any table order.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from parcelvault.functions.dates import is_null_or_on_or_after
from parcelvault.model.vault_types import (
    EffectivitySatellite,
    Hub,
    Link,
    Reference,
    Satellite,
    VaultTable,
)
from parcelvault.operators.effectivity import (
    find_effectivity_changes,
    build_effectivity_rows,
    build_initial_effectivity_rows,
    find_unlogged_events,
)
from parcelvault.operators.hot_keys import HotKeys
from parcelvault.operators.hubs_links import (
    to_hub_rows,
    to_reference_rows,
    build_hub_rows,
    build_link_rows,
)
from parcelvault.operators.joins import lookup
from parcelvault.operators.satellites import (
    ADDED,
    CLOSED,
    TOO_LATE,
    get_distinct_keys,
    compute_satellite_changes,
    versions,
)
from parcelvault.operators.snapshots import (
    changed_keys,
    snapshot_changes,
    snapshot_versions,
)
from parcelvault.sources.scratch import Scratch, pin
from parcelvault.sources.sieves import BloomFilter
from parcelvault.sources.sizes import is_large, is_worth_sifting
from parcelvault.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class LoadResult:
    """Counts of added and closed rows, and the ``update_id`` of any rows rejected as late."""

    added: int
    closed: int = 0
    late_updates: DataFrame | None = None


@dataclass(frozen=True)
class BatchStats:
    """Statistics about a staged batch, shared by all tables loaded from it.

    ``first_day`` is the batch's earliest load date; history that ended before it is not read.
    ``horizon`` is the satellite's high-water mark: its latest load, even if that changed nothing.
    ``repeated`` matches every duplicated business key; ``is_unique`` means there are none.
    ``is_bulk`` marks a batch too large to materialize again just to prefilter a stored table.
    """

    hot_keys: HotKeys | None = None
    first_day: date | None = None
    horizon: datetime | None = None
    repeated: BloomFilter = BloomFilter()
    is_unique: bool = False
    is_bulk: bool = False

    def should_sift(self, stored: DataFrame) -> bool:
        """Return whether to materialize the incoming rows in order to prefilter ``stored``."""
        return not self.is_bulk and is_large(stored)


def load(
    vault: Warehouse,
    target: VaultTable,
    staged: DataFrame,
    facts: BatchStats = BatchStats(),
) -> LoadResult:
    """Incrementally load a hub, link or satellite from staged rows spanning any number of loads."""
    table = vault.table(target.table)
    match target:
        case Hub():
            return LoadResult(
                table.insert_new(
                    build_hub_rows(staged, target), facts.should_sift
                ).count
            )
        case Link():
            link_rows = build_link_rows(staged, target, facts.repeated)
            return LoadResult(table.insert_new(link_rows, facts.should_sift).count)
        case Satellite():
            return _load_satellite(table, target, staged, facts)
        case EffectivitySatellite():
            return _load_effectivity(vault, target, staged, facts)
    raise TypeError(f"{target.name} can only be loaded from a snapshot")


def load_snapshot(
    vault: Warehouse,
    target: Reference | Hub | Satellite,
    snapshot: DataFrame,
    facts: BatchStats = BatchStats(),
) -> LoadResult:
    """Load a table from a staged snapshot: a single load with one row per business key."""
    table = vault.table(target.table)
    match target:
        case Reference():
            return LoadResult(
                table.insert_new(to_reference_rows(snapshot, target)).count
            )
        case Hub():
            return LoadResult(
                table.insert_new(to_hub_rows(snapshot, target), facts.should_sift).count
            )
    incoming = snapshot_versions(snapshot, target)
    if not table.exists():
        return LoadResult(table.append(incoming).count)
    key_cols = [target.hub.table.key]
    with (
        table.counterparts(incoming, key_cols, date.max, facts.should_sift) as (
            incoming,
            stored,
        ),
        Scratch(vault.spark) as scratch,
    ):
        changed_key_filter = changed_keys(incoming, target, stored).pinned(scratch)
        incoming, stored = (
            changed_key_filter.sift(df, key_cols) for df in (incoming, stored)
        )
        return _apply_changes(table, snapshot_changes(incoming, target, stored))


def _load_satellite(
    table: Table, satellite: Satellite, staged: DataFrame, facts: BatchStats
) -> LoadResult:
    if not table.exists():
        return LoadResult(
            table.append(versions(staged, satellite, facts.hot_keys)).count
        )
    batch_keys = get_distinct_keys(staged, satellite)
    with table.counterparts(batch_keys, [satellite.hub.table.key], facts.first_day) as (
        _,
        stored,
    ):
        changes = compute_satellite_changes(
            staged, satellite, stored, facts.hot_keys, facts.horizon
        )
        return _apply_changes(table, changes)


def _load_effectivity(
    vault: Warehouse,
    effectivity: EffectivitySatellite,
    events: DataFrame,
    facts: BatchStats,
) -> LoadResult:
    event_log = vault.table(effectivity.event_log)
    table = vault.table(effectivity.table)
    if not (event_log.exists() or table.exists()):
        if facts.is_unique:
            new_events = event_log.append(
                events.withColumn("is_late", F.lit(False))
            ).rows
            return LoadResult(
                table.append(
                    build_initial_effectivity_rows(new_events, effectivity)
                ).count
            )
        new_events = event_log.append(
            find_unlogged_events(events, effectivity, event_log.read(), facts.hot_keys)
        ).rows
        return LoadResult(
            table.append(build_effectivity_rows(new_events, effectivity)).count
        )
    subject_col = effectivity.subject
    subjects = events.select(subject_col).distinct()
    with event_log.counterparts(subjects, [subject_col], sift_if=is_worth_sifting) as (
        subjects,
        candidates,
    ):
        prior_events = lookup(candidates, subjects, subject_col, "semi")
        new_events = event_log.append(
            find_unlogged_events(events, effectivity, prior_events, facts.hot_keys)
        ).rows
        incoming = build_effectivity_rows(
            prior_events.unionByName(new_events), effectivity
        )
        if facts.first_day:
            incoming = incoming.where(
                is_null_or_on_or_after("load_end_dts", facts.first_day)
            )
        with table.counterparts(incoming, None, facts.first_day, facts.should_sift) as (
            incoming,
            stored,
        ):
            return _apply_changes(
                table, find_effectivity_changes(incoming, effectivity, stored)
            )


def _apply_changes(table: Table, changes: DataFrame) -> LoadResult:
    """Merge the changes. Late rows are rare, so they are materialized only if any were counted."""
    outcome = F.col("outcome")
    observation = Observation()
    count_exprs = (
        F.count_if(outcome == kind).alias(kind) for kind in (ADDED, CLOSED, TOO_LATE)
    )
    table.merge(changes.observe(observation, *count_exprs).where(outcome != TOO_LATE))
    counts = observation.get
    late_rows = changes.where(outcome == TOO_LATE)
    late_updates = pin(late_rows.select("update_id")) if counts[TOO_LATE] else None
    return LoadResult(counts[ADDED], counts[CLOSED], late_updates)
