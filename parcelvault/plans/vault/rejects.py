"""Quarantine source rows that cannot be loaded as is into a vault table, with a reject reason."""

import logging
from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import record, union_all
from parcelvault.model.bookkeeping import vault_rejects
from parcelvault.model.vault_types import BUSINESS_KEY, Satellite, VaultTable
from parcelvault.operators.constraints import any_violation, format_reject_reason
from parcelvault.operators.joins import lookup
from parcelvault.plans.staging import (
    ENDPOINT_ROLES,
    flag_unresolved_endpoints,
    unresolved_flag_name,
)
from parcelvault.plans.vault.batches import Batch, get_key_source_columns
from parcelvault.sources.warehouse import IS_DELETED, Warehouse

_log = logging.getLogger(__name__)

_LATE_REASON = "late"

_ENDPOINT_KEYS = {role.name for role in ENDPOINT_ROLES}


def keep_faulty_rows(
    vault: Warehouse, batch: Batch, targets: Sequence[VaultTable]
) -> None:
    """Quarantine a resolved batch's rows with missing keys or values, or unresolved references."""
    conditions_by_table = {
        target.name: _build_reject_conditions(batch, target) for target in targets
    }
    reject_structs = [
        record(table_name=F.lit(name), reject_reason=format_reject_reason(**conditions))
        for name, conditions in conditions_by_table.items()
    ]
    checks = ChainMap(
        *(
            by_column
            for conditions in conditions_by_table.values()
            for by_column in conditions.values()
        )
    )
    df = batch.rows
    if batch.ties is not None:
        has_non_endpoint_violation = any_violation(
            check for name, check in checks.items() if name not in _ENDPOINT_KEYS
        )
        df = flag_unresolved_endpoints(df, batch.ties, keep=has_non_endpoint_violation)
    invalid_df = df.where(any_violation(checks.values())).distinct()
    rejects_df = invalid_df.select(
        *batch.source.columns, F.inline(F.array(*reject_structs))
    )
    vault.table(vault_rejects(batch.source)).insert_new(
        rejects_df.dropna(subset="reject_reason")
    )


def store_late_rows(
    vault: Warehouse, batch: Batch, late_updates: Mapping[str, DataFrame]
) -> None:
    """Quarantine late-arriving rows. ``late_updates`` maps table names to their late update IDs."""
    _log.warning(
        "Rows came too late for %s and await a backfill", ", ".join(late_updates)
    )
    late_df = union_all(
        ids_df.withColumn("table", F.lit(name)) for name, ids_df in late_updates.items()
    )
    tables_by_update_df = late_df.groupBy("update_id").agg(
        F.collect_set("table").alias("tables")
    )
    rejects_df = lookup(batch.rows, tables_by_update_df, "update_id", "inner").select(
        *batch.source.columns,
        F.explode("tables").alias("table_name"),
        F.lit(_LATE_REASON).alias("reject_reason"),
    )
    vault.table(vault_rejects(batch.source)).insert_new(rejects_df.distinct())


def clear_late_rows(vault: Warehouse, batch: Batch) -> None:
    """Delete the batch's late-arriving rows from the rejects table once they are backfilled."""
    rejects_table = vault.table(vault_rejects(batch.source))
    late_df = rejects_table.read().where(F.col("reject_reason") == _LATE_REASON)
    if not late_df.isEmpty():
        backfilled_df = late_df.join(
            batch.rows.select("update_id").distinct(), "update_id", "semi"
        )
        rejects_table.merge(backfilled_df.withColumn(IS_DELETED, F.lit(True)))


def _build_reject_conditions(
    batch: Batch, target: VaultTable
) -> dict[str, dict[str, Column]]:
    missing, unresolved = {}, {}
    for column in get_key_source_columns(target):
        is_invalid = (
            F.col(unresolved_flag_name(column))
            if column in _ENDPOINT_KEYS
            else F.isnull(column)
        )
        (missing if column == BUSINESS_KEY else unresolved)[column] = is_invalid
    if isinstance(target, Satellite):
        missing |= batch.payload_faults(target)
    return {"missing": missing, "unresolved": unresolved}
