"""Load batches into any set of vault tables."""

from collections import ChainMap
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelvault.functions.frames import create_literal_df
from parcelvault.model.bookkeeping import loaded_ranges, vault_rejects
from parcelvault.model.vault import TABLES, get_entities_for_tables
from parcelvault.model.vault_types import EffectivitySatellite, VaultTable
from parcelvault.operators.loaders import LoadResult
from parcelvault.plans.staging import with_hex_hashes
from parcelvault.plans.vault.batches import Batch, FeedBatch
from parcelvault.plans.vault.rejects import keep_faulty_rows, store_late_rows
from parcelvault.session import run_concurrently
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.scratch import temporary_pins
from parcelvault.sources.warehouse import Warehouse

# After each batch, any of its tables with more than this many write fragments is compacted.
MAX_FRAGMENTS = 32


def load_batches_with_results(
    vault: Warehouse, batches: Sequence[Batch], tables: Collection[VaultTable] = TABLES
) -> dict[str, LoadResult]:
    """Load each batch into its target tables within ``tables``, and store the rejected rows.

    Returns a ``LoadResult`` per table name. Hash keys are computed rather than looked up, so the
    tables have no load-order dependencies and are all loaded concurrently.
    """
    tasks = (partial(_load_batch, vault, batch, tables) for batch in batches)
    return dict(ChainMap(*run_concurrently(vault.spark, tasks)))


def load_batches(
    vault: Warehouse, batches: Sequence[Batch], tables: Collection[VaultTable] = TABLES
) -> dict[str, int]:
    """Like ``load_batches_with_results``, but return only the inserted row count per table."""
    return {
        name: result.added
        for name, result in load_batches_with_results(vault, batches, tables).items()
    }


def load_from_feed(
    spark: SparkSession, data_dir: str, target: str | None, table: VaultTable
) -> DataFrame:
    """Load one table from its full change feed and return it with hex-encoded hashes."""
    vault = Warehouse(spark, target)
    (entity,) = get_entities_for_tables([table])
    _load_batch(vault, FeedBatch.of(Inputs(spark, data_dir), entity), [table])
    return with_hex_hashes(vault.table(table.table).read())


def build_load_report(spark: SparkSession, **metrics: Mapping[str, int]) -> DataFrame:
    """Build a report with one row per ``table_name`` and one count column per metric."""
    table_names = sorted({name for counts in metrics.values() for name in counts})
    rows = [
        (name, *(counts.get(name, 0) for counts in metrics.values()))
        for name in table_names
    ]
    report_df = create_literal_df(spark, rows, ["table_name", *metrics])
    return report_df.withColumns(
        {name: report_df[name].cast("bigint") for name in metrics}
    )


def _load_batch(
    vault: Warehouse, batch: Batch, tables: Collection[VaultTable]
) -> dict[str, LoadResult]:
    targets = [target for target in batch.entity.targets if target in tables]
    with temporary_pins(vault.spark) as scratch:
        batch = batch.resolved(targets, scratch)

        def load_tables() -> dict[str, LoadResult]:
            load_table = batch.loader(vault, targets, scratch)
            table_results = run_concurrently(
                vault.spark, (partial(load_table, target) for target in targets)
            )
            batch.record_as_loaded(vault, targets)
            return {
                target.name: result for target, result in zip(targets, table_results)
            }

        store_rejects = partial(keep_faulty_rows, vault, batch, targets)
        results, _ = run_concurrently(vault.spark, [load_tables, store_rejects])
        late_updates = {
            name: result.late_updates
            for name, result in results.items()
            if result.late_updates is not None
        }
        if late_updates:
            store_late_rows(vault, batch, late_updates)

    event_logs = (
        target.event_log
        for target in targets
        if isinstance(target, EffectivitySatellite)
    )
    written_specs = (*(target.table for target in targets), *event_logs)
    for spec in (
        *written_specs,
        vault_rejects(batch.source),
        loaded_ranges(batch.source),
    ):
        vault.table(spec).compact(MAX_FRAGMENTS)
    return {
        name: LoadResult(result.added, result.closed)
        for name, result in results.items()
    }
