"""Publish warehouse tables as plain Parquet at fixed paths, for consumers without this library."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.frames import create_literal_df, union_all
from parcelvault.model.later_star import LATER_LOAD_DTS
from parcelvault.model.tables import TableSpec
from parcelvault.operators.audits import AuditFailed, table_name
from parcelvault.operators.history import LOAD_TIME
from parcelvault.plans.vault.later_snapshots import later_extract
from parcelvault.plans.vault.migration import (
    VAULT_SPECS,
    migrate_star,
    get_or_migrate_vault,
)
from parcelvault.session import run_concurrently
from parcelvault.sources import files
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.scratch import pin, write_parquet
from parcelvault.sources.sieves import BloomFilter
from parcelvault.sources.warehouse import TABLE_SPEC_FILE, Warehouse, write_table_spec

# Subdirectory of the destination where previous publications are archived for rollback or expiry.
PUBLICATION_ARCHIVE_DIR = "_earlier"


def publish_tables(
    source: Warehouse, specs: Sequence[TableSpec], destination: str
) -> DataFrame:
    """Publish each table to ``<destination>/<name>`` with exactly its declared columns and rows.

    All tables are first written to a staging directory and their row counts are validated, so a
    failure leaves the previous publication in place. The previous publication is then archived
    under ``_earlier`` rather than deleted. Raises ``FileExistsError`` if a target path exists but
    is not a published table. Returns the result of ``profile_published_tables``.
    """
    spark = source.spark
    paths = {spec: f"{destination}/{spec.name}" for spec in specs}
    for path in paths.values():
        if files.exists(spark, path) and not files.exists(
            spark, f"{path}/{TABLE_SPEC_FILE}"
        ):
            raise FileExistsError(f"{path} exists and is not a published table")
    staging_dir = files.ManagedFolder(spark, destination, "_draft")

    def stage_table(spec: TableSpec) -> tuple[int, DataFrame]:
        staging_path = f"{staging_dir.path}/{spec.name}"
        row_count = write_parquet(source.table(spec).read(), staging_path).count
        write_table_spec(spark, staging_path, spec)
        return row_count, spark.read.parquet(staging_path)

    try:
        expected_counts, staged_dfs = zip(
            *run_concurrently(spark, (partial(stage_table, spec) for spec in specs))
        )
        profile_df = pin(profile_published_tables(dict(zip(specs, staged_dfs))))
        actual_counts = dict(profile_df.select("table_name", "row_count").collect())
        if mismatched := [
            spec.name
            for spec, count in zip(specs, expected_counts)
            if actual_counts[spec.name] != count
        ]:
            raise AuditFailed(f"Published row counts differ in {', '.join(mismatched)}")
        archive_dir = files.ManagedFolder(
            spark, f"{destination}/{PUBLICATION_ARCHIVE_DIR}", "publication"
        )
        for spec, path in paths.items():
            if files.exists(spark, path):
                files.move_folder(spark, path, f"{archive_dir.path}/{spec.name}")
            files.move_folder(spark, f"{staging_dir.path}/{spec.name}", path)
    finally:
        staging_dir.remove()
    return profile_df


def profile_published_tables(tables: dict[TableSpec, DataFrame]) -> DataFrame:
    """Return each table's ``column_count``, ``row_count``, ``distinct_keys`` and ``last_load_dts``.

    For satellites, ``distinct_keys`` counts parent hash keys and ``open_rows`` is also reported.
    """

    def select_key_and_timestamps(spec: TableSpec, df: DataFrame) -> DataFrame:
        key_field = spec.field(spec.primary_key[0])
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        key_col = F.col(key_field.name).cast(
            "binary" if key_field.type == "binary" else "string"
        )
        timestamp_cols = (
            name if name in df.columns else null_timestamp.alias(name)
            for name in LOAD_TIME
        )
        return df.select(
            table_name(spec), key_col.cast("binary").alias("key"), *timestamp_cols
        )

    combined_df = union_all(
        select_key_and_timestamps(spec, df) for spec, df in tables.items()
    )
    keys_df = combined_df.select("table_name", "key").dropna()
    distinct_keys_df = BloomFilter.of_repeated(keys_df, keys_df.columns).divert(
        keys_df, keys_df.columns, DataFrame.distinct
    )
    key_counts_df = distinct_keys_df.groupBy("table_name").agg(
        F.count("*").alias("distinct_keys")
    )
    stats_df = (
        combined_df.groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("load_end_dts")).alias("open_rows"),
            F.max("load_dts").alias("last_load_dts"),
        )
        .join(key_counts_df, "table_name", "left")
        .select(
            "table_name", "row_count", "distinct_keys", "open_rows", "last_load_dts"
        )
    )
    metadata_rows = [
        (spec.name, len(tables[spec].columns), "load_end_dts" in spec.columns)
        for spec in tables
    ]
    metadata_df = create_literal_df(
        stats_df.sparkSession,
        metadata_rows,
        ["table_name", "column_count", "is_satellite"],
    )
    profile_df = metadata_df.join(stats_df, "table_name", "left").fillna(0)
    open_rows = F.when(F.col("is_satellite"), F.col("open_rows"))
    return profile_df.withColumn("open_rows", open_rows).drop("is_satellite")


def vault_publish(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load both star schema extracts into a new vault, publishing to one destination after each."""
    inputs = Inputs(spark, data_dir)
    vault = get_or_migrate_vault(inputs, None)
    destination = Warehouse(spark, destination).folder
    first_profile_df = publish_tables(vault, VAULT_SPECS, destination)
    migrate_star(later_extract(inputs), vault, LATER_LOAD_DTS)
    second_profile_df = publish_tables(vault, VAULT_SPECS, destination)
    numbered_profiles = enumerate([first_profile_df, second_profile_df], start=1)
    return union_all(
        df.select(F.lit(n).alias("publication"), "*") for n, df in numbered_profiles
    )
