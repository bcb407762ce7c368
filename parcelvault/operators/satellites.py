"""Build satellite versions (SCD Type 2) from a change feed of full row images.

Rows are deduplicated per key and load, keeping the greatest ``update_id``. In load order, a row
starts a version if it is the key's first or its payload differs from the previous row, so
A, A, B, A yields three versions. Each version ends when the next one starts.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.dates import timestamp_ntz_literal
from parcelvault.functions.frames import union_all
from parcelvault.functions.keys import hash_diff, hash_key
from parcelvault.model.tables import names
from parcelvault.model.vault_types import BUSINESS_KEY, Satellite
from parcelvault.operators.constraints import any_violation, null_checks
from parcelvault.operators.hot_keys import HotKeys
from parcelvault.operators.joins import lookup
from parcelvault.operators.timeline import (
    Timeline,
    lead_value,
    last_non_null_before,
    aggregate_over_key,
    lag_value,
)

# Values of the ``outcome`` column, which classifies each change to a satellite.
ADDED = "added"
CLOSED = "closed"
TOO_LATE = "too_late"

_STAGED_METADATA_COLUMNS = (BUSINESS_KEY, "load_dts", "record_source", "update_id")


def filter_complete_rows(staged: DataFrame, satellite: Satellite) -> DataFrame:
    """Return the staged rows whose business key and required payload columns are non-null."""
    is_incomplete = any_violation(null_checks(satellite.payload).values())
    return staged.where(F.col(BUSINESS_KEY).isNotNull() & ~is_incomplete)


def build_version_timeline(
    staged: DataFrame, satellite: Satellite, hot_keys: HotKeys | None = None
) -> Timeline:
    """Return a timeline of the rows that start a version. Business keys must be non-null."""
    payload_cols = names(satellite.payload)
    df = staged.select(*_STAGED_METADATA_COLUMNS, *payload_cols)
    return Timeline.of(
        df, [BUSINESS_KEY], ["load_dts"], ["update_id"], hot_keys
    ).changes(payload_cols)


def versions(
    staged: DataFrame, satellite: Satellite, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build the full satellite history, keeping each version's business key and ``update_id``."""
    timeline = build_version_timeline(staged, satellite, hot_keys)
    return with_hash_columns(
        timeline.look(load_end_dts=lead_value(F.col("load_dts"))).rows(), satellite
    )


def with_hash_columns(df: DataFrame, satellite: Satellite) -> DataFrame:
    """Add the hub's hash key and ``hash_diff``. Call this last, as most rows start no version."""
    return df.withColumns(
        {
            satellite.hub.table.key: hash_key(BUSINESS_KEY),
            "hash_diff": hash_diff(satellite.payload),
        }
    )


def get_distinct_keys(staged: DataFrame, satellite: Satellite) -> DataFrame:
    """Return the distinct business keys with their hash keys."""
    keys = staged.select(BUSINESS_KEY).distinct()
    return keys.withColumn(satellite.hub.table.key, hash_key(BUSINESS_KEY))


def compute_satellite_changes(
    staged: DataFrame,
    satellite: Satellite,
    stored: DataFrame,
    hot_keys: HotKeys | None = None,
    horizon: datetime | None = None,
) -> DataFrame:
    """Return the changes a batch makes to a stored satellite, as versions with an ``outcome``.

    ``ADDED`` rows are new versions and ``CLOSED`` rows are newly end-dated stored versions. A row
    that is no newer than its key's last stored version is never added. If it matches the version
    in effect at its load time, it is dropped as a replay; otherwise it is ``TOO_LATE``.

    The same applies to a stored key's rows from before ``horizon``, the latest load so far. A later
    unchanged resend would not have been stored, so they could wrongly become the current version.
    """
    payload_cols = names(satellite.payload)
    batch = staged.select(
        *_STAGED_METADATA_COLUMNS, *payload_cols, F.lit(False).alias("is_stored")
    )
    stored = stored.select(satellite.table.columns)
    overlapping = _get_overlapping_versions(
        stored, staged, satellite.hub.table.key
    ).select(
        BUSINESS_KEY,
        "load_dts",
        "record_source",
        *payload_cols,
        F.lit(True).alias("is_stored")
    )
    is_stored = F.col("is_stored")
    load_dts = F.col("load_dts")
    payload = F.struct(*payload_cols)

    timeline = Timeline.of(
        union_all([batch, overlapping]),
        keys=[BUSINESS_KEY],
        order=["load_dts", "is_stored"],
        prefer=["update_id"],
        hot_keys=hot_keys or HotKeys.of(staged, [BUSINESS_KEY]),
    ).look(
        before=lag_value(F.struct(load_dts, payload.alias("image"))),
        after=lead_value(F.struct(load_dts, payload.alias("image"))),
        stored_before=last_non_null_before(F.when(is_stored, payload)),
        last_stored_dts=aggregate_over_key(F.max, F.when(is_stored, load_dts)),
    )
    last_stored_dts = F.col("last_stored_dts")

    def is_behind_watermark(ts: Column) -> Column:
        is_before_horizon = last_stored_dts.isNotNull() & (
            ts < timestamp_ntz_literal(horizon or datetime.min)
        )
        return ((ts <= last_stored_dts) | is_before_horizon).eqNullSafe(True)

    # Compare a batch row with the stored version from the same load, which sorts right after it;
    # otherwise with the preceding stored version; or, past the watermark, with the previous row.
    effective_payload = (
        F.when(F.col("after.load_dts") == load_dts, F.col("after.image"))
        .when(is_behind_watermark(F.col("before.load_dts")), F.col("stored_before"))
        .otherwise(F.col("before.image"))
    )
    end_dated = (
        timeline.where(is_stored | ~payload.eqNullSafe(effective_payload))
        .transform(
            lambda df: df.withColumn(
                "is_late", ~is_stored & is_behind_watermark(load_dts)
            )
        )
        .within("is_late")
        .look(load_end_dts=lead_value(load_dts))
    )
    outcome = (
        F.when(F.col("is_late"), TOO_LATE)
        .when(~is_stored, ADDED)
        .when((load_dts == last_stored_dts) & F.col("load_end_dts").isNotNull(), CLOSED)
    )
    changes = end_dated.rows().withColumn("outcome", outcome).dropna(subset="outcome")
    output_cols = [*satellite.table.columns, BUSINESS_KEY, "update_id", "outcome"]
    return with_hash_columns(changes, satellite).select(output_cols)


def _get_overlapping_versions(
    stored: DataFrame, batch: DataFrame, hash_key_col: str
) -> DataFrame:
    """Return stored versions that outlast their key's first batch row, usually just the open one."""
    batch_starts = batch.groupBy(BUSINESS_KEY).agg(
        F.min("load_dts").alias("batch_start")
    )
    batch_starts = batch_starts.withColumn(hash_key_col, hash_key(BUSINESS_KEY))
    end_dts = F.col("load_end_dts")
    return lookup(stored, batch_starts, hash_key_col, "inner").where(
        end_dts.isNull() | (end_dts > F.col("batch_start"))
    )
