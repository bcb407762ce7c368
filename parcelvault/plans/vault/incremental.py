"""Incremental vault loads from the change feeds, batched by load timestamp range."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parcelvault.model import vault as model
from parcelvault.model.vault_types import VaultTable
from parcelvault.plans.vault.batches import FeedBatch
from parcelvault.plans.vault.loading import load_batches, build_load_report
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def load_feeds(
    inputs: Inputs,
    vault: Warehouse,
    start: datetime | None = None,
    end: datetime | None = None,
    tables: Collection[VaultTable] = model.CHANGE_FEED_TARGETS,
) -> dict[str, int]:
    """Load feed rows with ``start <= load_dts < end``; return inserted row counts by table name.

    Loading batches in chronological order is equivalent to a single full load. To recover from a
    failure, rerun the same batch. Late-arriving rows that predate the vault's latest load and would
    change history are written to the rejects table, for ``vault_backfill`` to apply.
    """
    entities = model.get_entities_for_tables(tables)
    batches = [FeedBatch.of(inputs, entity, start, end) for entity in entities]
    return load_batches(vault, batches, tables)


def vault_feed_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Load one batch of the three feeds into the vault and report inserted row counts per table."""
    vault = Warehouse(spark, target)
    if target and vault.table(model.REF_STATUS.table).read().isEmpty():
        _log.warning(
            "No star has been migrated into %s; until then its links have orphans",
            target,
        )
    return build_load_report(
        spark, added_rows=load_feeds(Inputs(spark, data_dir), vault, start, end)
    )
