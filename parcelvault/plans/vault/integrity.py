"""Integrity and constraint checks for a stored vault."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.model.vault import SAT_SHIPMENT_DELIVERY, TABLES
from parcelvault.model.vault_types import VaultTable
from parcelvault.operators.audits import count_column_violations
from parcelvault.operators.key_audits import foreign_key_counts, integrity_report
from parcelvault.plans.vault.migration import (
    VAULT_SPECS,
    get_or_migrate_vault,
    find_undated_versions,
)
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.warehouse import Warehouse


def check_vault_integrity(
    vault: Warehouse, tables: Iterable[VaultTable] = TABLES
) -> DataFrame:
    """Return ``row_count``, ``orphan_rows`` and ``repeated_keys`` for each table.

    Orphan rows indicate a load that failed partway through and has not been rerun.
    """
    stored_dfs = vault.read_all(VAULT_SPECS)
    return integrity_report(
        {table.table: stored_dfs[table.table] for table in tables}, stored_dfs
    )


def find_constraint_violations(vault: Warehouse) -> DataFrame:
    """Count violations per failed ``foreign_key``, ``not_null``, ``length`` or ``real_date`` check."""
    stored_dfs = vault.read_all(VAULT_SPECS)
    column_checks_df = count_column_violations(stored_dfs)
    fk_checks_df = foreign_key_counts(stored_dfs, stored_dfs).withColumn(
        "constraint", F.lit("foreign_key")
    )
    label_cols = map(F.lit, (SAT_SHIPMENT_DELIVERY.name, "ship_date", "real_date"))
    date_check_df = find_undated_versions(vault).select(*label_cols, F.count("*"))
    checks_df = column_checks_df.union(
        fk_checks_df.select(column_checks_df.columns)
    ).union(date_check_df)
    return checks_df.where(F.col("violations") > 0)


def vault_constraint_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List the declared constraints that a stored vault violates, with violating row counts.

    Loads retain over-length values and invalid ship dates to avoid data loss; this audit reports
    them. If the target has no vault yet, the star schema is migrated into it first.
    """
    return find_constraint_violations(
        get_or_migrate_vault(Inputs(spark, data_dir), target)
    )
