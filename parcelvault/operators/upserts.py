"""Upserts that maintain one current row per key when batches may arrive out of order."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import max_row_per_key, union_all
from parcelvault.sources.warehouse import Table

Aggregations = Mapping[str, Callable[[str], Column]]


def upsert_latest(table: Table, df: DataFrame, version_cols: Sequence[str]) -> None:
    """Upsert the latest row per key by ``version_cols``, unless the stored row is at least as new.

    The version columns are stored with the row, so batches can be replayed or arrive out of order.
    """
    key_cols = list(table.spec.primary_key)
    latest = max_row_per_key(df, key_cols, version_cols)
    if not table.exists():
        table.replace(latest)
        return
    with table.counterparts(latest) as (latest, stored):
        stored_version = F.col("_stored_version")
        versions_df = stored.select(
            *key_cols, F.struct(*version_cols).alias("_stored_version")
        )
        is_newer = stored_version.isNull() | (F.struct(*version_cols) > stored_version)
        table.merge(latest.join(versions_df, key_cols, "left").where(is_newer))


def upsert_aggregates(table: Table, df: DataFrame, aggregations: Aggregations) -> None:
    """Merge rows into per-key aggregates. ``aggregations`` maps columns to ``F.sum``, ``F.min``, etc.

    To avoid double counting, this is a no-op if the table already has a write with its
    warehouse's label. Only the aggregates for keys in the batch are written.
    """
    if table.has_label():
        return

    def aggregate_by_key(input_df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in aggregations.items()
        )
        return input_df.groupBy(*table.spec.primary_key).agg(*agg_exprs)

    if not table.exists():
        table.replace(aggregate_by_key(df))
        return
    with table.counterparts(aggregate_by_key(df)) as (batch_aggregates, stored):
        matched = stored.join(batch_aggregates, list(table.spec.primary_key), "semi")
        table.merge(aggregate_by_key(union_all([batch_aggregates, matched])))


def upsert_distinct_aggregates(
    table: Table, df: DataFrame, aggregations: Aggregations, dedup_table: Table
) -> None:
    """Like ``upsert_aggregates``, but deduplicate rows within and across batches.

    ``dedup_table`` tracks processed rows by its primary key. It is written last, so a batch
    retried after a failure identifies the same new rows as the first attempt.
    """
    can_prune_by_date = dedup_table.spec.retired_at and dedup_table.exists()
    since = (
        df.agg(F.min(dedup_table.spec.retired_at)).first()[0]
        if can_prune_by_date
        else None
    )
    with dedup_table.counterparts(df.distinct(), since=since) as (df, seen_rows):
        new_rows = df.join(seen_rows, list(dedup_table.spec.primary_key), "anti")
        upsert_aggregates(table, new_rows, aggregations)
        dedup_table.append(new_rows)
