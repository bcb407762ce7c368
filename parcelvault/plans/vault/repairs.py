"""Backfill a missed change feed batch into a vault that already contains later loads."""

from collections import ChainMap, Counter
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.dates import timestamp_ntz_literal
from parcelvault.model.vault import CHANGE_FEED_TARGETS, Entity, get_entities_for_tables
from parcelvault.model.vault_types import BUSINESS_KEY, Hub, Link, Satellite, VaultTable
from parcelvault.operators import backfill
from parcelvault.operators.audits import count_rows
from parcelvault.operators.hubs_links import build_hub_rows, build_link_rows
from parcelvault.operators.joins import lookup
from parcelvault.plans.vault.batches import FeedBatch, get_historized_targets
from parcelvault.plans.vault.loading import build_load_report
from parcelvault.plans.vault.rejects import clear_late_rows, keep_faulty_rows
from parcelvault.session import run_concurrently
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.scratch import temporary_pins
from parcelvault.sources.sieves import BloomFilter
from parcelvault.sources.sizes import is_worth_sifting
from parcelvault.sources.warehouse import Warehouse


def vault_backfill(
    spark: SparkSession, data_dir: str, target: str, start: datetime, end: datetime
) -> DataFrame:
    """Backfill an existing vault with the missed feed rows where ``start <= load_dts < end``.

    The result matches a single load of all rows: first-seen timestamps move earlier, and versions
    and statuses are inserted, updated or deleted. Only keys with missed rows are recomputed, so
    the feeds must still contain the other rows for those keys. The job is idempotent. Returns each
    table's ``inserted_rows``, ``updated_rows``, ``deleted_rows`` and ``row_count``.
    """
    inputs = Inputs(spark, data_dir)
    vault = Warehouse(spark, target)
    entities = get_entities_for_tables(CHANGE_FEED_TARGETS)
    repair_tasks = (
        partial(_repair_entity, inputs, vault, entity, start, end)
        for entity in entities
    )
    action_counts = ChainMap(*run_concurrently(spark, repair_tasks))
    action_by_column = {
        "inserted_rows": backfill.INSERT,
        "updated_rows": backfill.UPDATE,
        "deleted_rows": backfill.DELETE,
    }
    report_counts = {
        column: {name: action_counts[name][action] for name in action_counts}
        for column, action in action_by_column.items()
    }
    row_counts_df = count_rows(
        vault.read_all(table.table for table in CHANGE_FEED_TARGETS)
    )
    return build_load_report(spark, **report_counts).join(row_counts_df, "table_name")


def _repair_entity(
    inputs: Inputs, vault: Warehouse, entity: Entity, start: datetime, end: datetime
) -> dict[str, Counter]:
    with temporary_pins(vault.spark) as scratch:
        missed_batch = FeedBatch.of(inputs, entity, start, end).resolved(
            entity.targets, scratch
        )
        replay_batch = _build_replay_batch(missed_batch, vault).resolved(
            get_historized_targets(entity.targets), scratch
        )

        def repair_target(target: VaultTable) -> Counter:
            table = vault.table(target.table)
            late_df = missed_batch.rows_for(target)
            match target:
                case Hub():
                    return backfill.repair_hub_or_link(
                        table, build_hub_rows(late_df, target)
                    )
                case Link():
                    return backfill.repair_hub_or_link(
                        table, build_link_rows(late_df, target)
                    )
                case Satellite():
                    return backfill.repair_satellite(
                        table, target, replay_batch.rows_for(target), late_df
                    )
            return backfill.repair_effectivity(
                vault, target, replay_batch.rows_for(target), late_df
            )

        repair_tasks = [partial(repair_target, target) for target in entity.targets]
        quarantine_task = partial(keep_faulty_rows, vault, missed_batch, entity.targets)
        *action_counts, _ = run_concurrently(
            vault.spark, [*repair_tasks, quarantine_task]
        )
        clear_late_rows(vault, missed_batch)
        missed_batch.record_as_loaded(vault, entity.targets)
    return {
        target.name: counts for target, counts in zip(entity.targets, action_counts)
    }


def _build_replay_batch(missed_batch: FeedBatch, vault: Warehouse) -> FeedBatch:
    """Return all feed rows for the missed batch's keys, excluding loads the vault has not reached."""
    full_batch = FeedBatch.of(missed_batch.inputs, missed_batch.entity)
    keys_df = missed_batch.rows.select(BUSINESS_KEY)
    key_filter = (
        BloomFilter.of(keys_df, [BUSINESS_KEY])
        if is_worth_sifting(full_batch.rows)
        else BloomFilter()
    )
    replay_df = lookup(
        key_filter.sift(full_batch.rows, [BUSINESS_KEY]),
        keys_df.distinct(),
        BUSINESS_KEY,
        "semi",
    )
    if loaded_ranges := missed_batch.ranges_loaded_into(vault):
        bounds = list(
            filter(None, chain(missed_batch.load_range, *loaded_ranges.values()))
        )
        replay_df = replay_df.where(
            F.col("load_dts").between(
                timestamp_ntz_literal(min(bounds)), timestamp_ntz_literal(max(bounds))
            )
        )
    return replace(full_batch, rows=replay_df)
