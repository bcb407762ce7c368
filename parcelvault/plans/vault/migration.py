"""Create the vault and migrate a star schema into it."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelvault.functions.frames import create_literal_df
from parcelvault.model import star
from parcelvault.model.bookkeeping import BOOKKEEPING_SPECS
from parcelvault.model.tables import TableSpec
from parcelvault.model.vault import (
    SAT_SHIPMENT_DELIVERY,
    TABLES,
    get_entities_for_tables,
)
from parcelvault.model.vault_types import VaultTable
from parcelvault.operators.audits import count_rows
from parcelvault.operators.key_audits import require_valid_keys
from parcelvault.plans.staging import STAR_LOAD_DTS, STAR_SOURCE
from parcelvault.plans.vault.batches import StarSnapshot
from parcelvault.plans.vault.loading import load_batches, build_load_report
from parcelvault.plans.vault.reading import stored_versions
from parcelvault.session import run_concurrently
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.warehouse import Warehouse

VAULT_SPECS = tuple(table.table for table in TABLES)


def vault_exists(warehouse: Warehouse) -> bool:
    """Return whether any vault table exists in the warehouse."""
    return any(warehouse.table(spec).exists() for spec in VAULT_SPECS)


def create_vault(vault: Warehouse) -> None:
    """Create the 24 vault tables empty, and truncate any existing bookkeeping tables.

    Streams that write to any of these tables will restart from their first input file.
    """
    existing_specs = [spec for spec in BOOKKEEPING_SPECS if vault.table(spec).exists()]
    run_concurrently(
        vault.spark,
        (vault.table(spec).create for spec in [*VAULT_SPECS, *existing_specs]),
    )


def vault_schema_create(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create or reset the vault for a star schema, and return a summary of its tables.

    The vault takes its column names and types from the star, so source tables that do not match
    their declared schema are rejected.
    """
    inputs = Inputs(spark, data_dir)
    vault = Warehouse(spark, target)
    schema_checks = (
        partial(inputs.require_declared_schema, spec) for spec in star.SOURCE_TABLES
    )
    run_concurrently(spark, schema_checks)
    create_vault(vault)

    stored_dfs = vault.read_all(VAULT_SPECS)

    def describe_table(spec: TableSpec) -> tuple:
        counts = (
            len(stored_dfs[spec].columns),
            len(spec.primary_key),
            len(spec.foreign_keys),
        )
        return spec.name, spec.name[:3], *counts

    columns = ["table_name", "kind", "column_count", "key_columns", "foreign_key_count"]
    summary_df = create_literal_df(spark, map(describe_table, VAULT_SPECS), columns)
    return summary_df.join(count_rows(stored_dfs), "table_name")


def migrate_star(
    inputs: Inputs,
    vault: Warehouse,
    load_dts: datetime = STAR_LOAD_DTS,
    record_source: str = STAR_SOURCE,
    tables: Collection[VaultTable] = TABLES,
) -> dict[str, int]:
    """Load a star schema snapshot into the vault; return inserted row counts by table name.

    Loading a newer snapshot with a later ``load_dts`` inserts only new and changed rows.
    """
    entities = get_entities_for_tables(tables)
    batches = [
        StarSnapshot.of(inputs, entity, load_dts, record_source) for entity in entities
    ]
    return load_batches(vault, batches, tables)


def get_or_migrate_vault(
    inputs: Inputs, target: str | None, tables: Collection[VaultTable] = TABLES
) -> Warehouse:
    """Return the existing vault in ``target``, or migrate the star schema into a new one.

    Without a target no other job will read the vault, so only the requested ``tables`` are loaded.
    """
    vault = Warehouse(inputs.spark, target)
    if not vault_exists(vault):
        migrate_star(inputs, vault, tables=TABLES if target else tables)
    return vault


def find_undated_versions(vault: Warehouse) -> DataFrame:
    """Return the delivery satellite versions stored with the sentinel for an invalid ship date."""
    return stored_versions(vault, SAT_SHIPMENT_DELIVERY).where("ship_date IS NULL")


def star_to_vault(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_dts: datetime = STAR_LOAD_DTS,
    record_source: str = STAR_SOURCE,
) -> DataFrame:
    """Migrate the star schema into all 24 vault tables and validate the result.

    Raises ``AuditFailed`` if the stored vault violates a primary or foreign key. Returns each
    table's ``row_count``, ``rerun_rows`` (rows inserted by a second run, which must be zero for an
    idempotent load) and ``undated_rows`` (invalid ship dates stored as 0001-01-01).
    """
    inputs = Inputs(spark, data_dir)
    vault = Warehouse(spark, target)
    migrate = partial(migrate_star, inputs, vault, load_dts, record_source)
    migrate()
    validate_keys = partial(require_valid_keys, vault.read_all(VAULT_SPECS))
    _, rerun_counts, undated_count = run_concurrently(
        spark, [validate_keys, migrate, find_undated_versions(vault).count]
    )
    report_df = build_load_report(
        spark,
        rerun_rows=rerun_counts,
        undated_rows={SAT_SHIPMENT_DELIVERY.name: undated_count},
    )
    return count_rows(vault.read_all(VAULT_SPECS)).join(report_df, "table_name")
