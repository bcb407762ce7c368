"""Backfill late-arriving rows into stored hubs, links and satellites.

Each ``repair_`` function writes only the changed rows and returns their counts by action.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from parcelvault.functions.frames import union_all
from parcelvault.functions.keys import hash_key
from parcelvault.model.vault_types import BUSINESS_KEY, EffectivitySatellite, Satellite
from parcelvault.operators.effectivity import (
    build_effectivity_rows,
    get_event_columns,
    find_unlogged_events,
)
from parcelvault.operators.hot_keys import HotKeys
from parcelvault.operators.hubs_links import LOAD_METADATA_COLUMNS
from parcelvault.operators.joins import lookup
from parcelvault.operators.satellites import get_distinct_keys, versions
from parcelvault.sources.scratch import Scratch, pin
from parcelvault.sources.sizes import is_worth_sifting
from parcelvault.sources.warehouse import IS_DELETED, Table, Warehouse

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def diff_versions(
    stored_df: DataFrame, repaired_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes that turn the versions in ``stored_df`` into those in ``repaired_df``.

    The result has the repaired columns, the stored end timestamp as ``old_end_dts``, and an
    ``action``: ``insert``, ``update`` or ``delete``. Unchanged versions are omitted.
    """
    compare_columns = ("hash_diff", "record_source", "load_end_dts")
    old_df = stored_df.select(
        *keys, "load_dts", F.struct(*compare_columns).alias("old")
    )
    action = (
        F.when(F.col("old").isNull(), INSERT)
        .when(F.col("hash_diff").isNull(), DELETE)
        .when(F.col("old") != F.struct(*compare_columns), UPDATE)
    )
    return (
        repaired_df.join(old_df, [*keys, "load_dts"], "full")
        .withColumns({"action": action, "old_end_dts": F.col("old.load_end_dts")})
        .where(F.col("action").isNotNull())
        .drop("old")
    )


@contextmanager
def backfill_corrections(
    table: Table, satellite: Satellite, received: DataFrame, late: DataFrame
) -> Iterator[DataFrame]:
    """Yield the changes that backfill ``late`` rows into the history, ready for ``table.merge``.

    A late row can split a version, move its start, or turn a later duplicate into a change, so the
    stored versions alone are not sufficient. ``received`` must contain every row for the affected
    keys, including the late rows. Only those keys are recomputed. Stored versions are also used as
    input, which preserves versions from other sources, such as a star schema snapshot.
    """
    key = satellite.hub.table.key
    hot_keys = HotKeys.of(received, [BUSINESS_KEY])
    with _select_affected_rows(table, get_distinct_keys(late, satellite), key) as (
        affected_keys_df,
        stored_df,
    ):
        stored_df = lookup(stored_df, affected_keys_df, key, "inner")
        history_df = union_all(
            [lookup(received, affected_keys_df, BUSINESS_KEY, "semi"), stored_df]
        )
        changes_df = diff_versions(
            stored_df, versions(history_df, satellite, hot_keys), [key, BUSINESS_KEY]
        )
        yield changes_df.withColumn(IS_DELETED, F.col("action") == DELETE)


def backfill_satellite(
    vault: Warehouse, satellite: Satellite, received: DataFrame, late: DataFrame
) -> DataFrame:
    """Merge the changes from ``backfill_corrections`` into a stored satellite and return them."""
    table = vault.table(satellite.table)
    with backfill_corrections(table, satellite, received, late) as changes_df:
        materialized_df = pin(changes_df)
    table.merge(materialized_df)
    return materialized_df


def repair_satellite(
    table: Table, satellite: Satellite, received: DataFrame, late: DataFrame
) -> Counter:
    """Merge the changes from ``backfill_corrections`` and return their counts by action."""
    with backfill_corrections(table, satellite, received, late) as changes_df:
        return _merge_and_count(table, changes_df)


def repair_hub_or_link(table: Table, df: DataFrame) -> Counter:
    """Upsert hub or link rows, updating existing keys only if the new load metadata is earlier."""
    key = table.spec.key
    new_metadata = F.struct(*LOAD_METADATA_COLUMNS)
    stored_metadata = F.col("known")
    with _select_affected_rows(table, df, key) as (df, stored_df):
        joined_df = df.join(
            stored_df.select(key, new_metadata.alias("known")), key, "left"
        )
        action = F.when(stored_metadata.isNull(), INSERT).when(
            new_metadata < stored_metadata, UPDATE
        )
        return _merge_and_count(table, joined_df.withColumn("action", action))


def repair_effectivity(
    vault: Warehouse,
    effectivity: EffectivitySatellite,
    received: DataFrame,
    late: DataFrame,
) -> Counter:
    """Rebuild the event log and effectivity intervals for the driving keys in ``late``.

    ``received`` must contain every event for those keys, including the late events. The log is
    written last because only the old log identifies the states whose rows may need deleting.
    """
    log_table = vault.table(effectivity.event_log)
    table = vault.table(effectivity.table)
    driving_key = effectivity.subject
    link_key = effectivity.link.table.key
    with (
        _select_affected_rows(
            log_table, late.select(driving_key).distinct(), driving_key
        ) as (keys_df, candidates_df),
        Scratch(vault.spark) as scratch,
    ):
        old_log_df, events_df = (
            lookup(df, keys_df, driving_key, "semi") for df in (candidates_df, received)
        )
        events_df = union_all(
            df.select(get_event_columns(effectivity)) for df in (events_df, old_log_df)
        )
        new_log_df = scratch.pin(
            find_unlogged_events(events_df, effectivity, old_log_df.limit(0))
        ).rows
        hashes_df = union_all([old_log_df, new_log_df]).select(
            hash_key(*effectivity.link.sources)
        )
        with _select_affected_rows(
            table, hashes_df.toDF(link_key).distinct(), link_key
        ) as (link_keys_df, stored_df):
            affected_df = lookup(stored_df, link_keys_df, link_key, "semi")
            action_counts = _reconcile(
                table, affected_df, build_effectivity_rows(new_log_df, effectivity)
            )
        _reconcile(log_table, old_log_df, new_log_df)
    return action_counts


def _select_affected_rows(
    table: Table, df: DataFrame, key: str
) -> AbstractContextManager[tuple[DataFrame, DataFrame]]:
    """Return a context manager that yields ``df`` and the stored rows that may match its keys.

    A repair affects few keys, so prefiltering the table is usually worth the cost.
    """
    return table.counterparts(df, [key], sift_if=is_worth_sifting)


def _reconcile(table: Table, stored_df: DataFrame, repaired_df: DataFrame) -> Counter:
    """Replace the table's ``stored_df`` rows with ``repaired_df``, matching on the primary key."""
    primary_key = list(table.spec.primary_key)
    row = F.struct(*table.spec.columns)
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), INSERT).when(new.isNull(), DELETE).when(old != new, UPDATE)
    )
    old_df = stored_df.select(*primary_key, row.alias("old"))
    new_df = repaired_df.select(*primary_key, row.alias("new"))
    diff_df = old_df.join(new_df, primary_key, "full").select(
        F.coalesce(new, old), action
    )
    return _merge_and_count(
        table, diff_df.toDF("row", "action").select("row.*", "action")
    )


def _merge_and_count(table: Table, changes_df: DataFrame) -> Counter:
    action = F.col("action")
    observation = Observation()
    counts = (
        F.count_if(action == kind).alias(kind) for kind in (INSERT, UPDATE, DELETE)
    )
    observed_df = changes_df.where(action.isNotNull()).observe(observation, *counts)
    table.merge(observed_df.withColumn(IS_DELETED, action == DELETE))
    return Counter(observation.get)
