"""Effectivity satellites, which track the state of each driving key in business time.

Each event has a driving key (the subject), a state and an ``event_time``. Events are first written
to the satellite's event log, where each is classified once as late or on time. The satellite is
derived entirely from that log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import union_all
from parcelvault.functions.keys import hash_diff, hash_key
from parcelvault.model.vault_types import EffectivitySatellite
from parcelvault.operators.hot_keys import HotKeys
from parcelvault.operators.satellites import ADDED, CLOSED
from parcelvault.operators.timeline import (
    Timeline,
    lead_value,
    max_before,
    aggregate_over_key,
)


def get_event_columns(effectivity: EffectivitySatellite) -> list[str]:
    """Return the columns required in an input event."""
    return [name for name in effectivity.event_log.columns if name != "is_late"]


def find_unlogged_events(
    events_df: DataFrame,
    effectivity: EffectivitySatellite,
    logged_df: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the latest event for each driving key and load that is not yet in the event log.

    ``logged_df`` holds the existing log rows for these keys. ``is_late`` is true if an earlier load
    contained a newer event, or if a later load was already logged when this one arrived.
    """
    driving_key = effectivity.subject
    columns = get_event_columns(effectivity)
    combined_df = union_all(
        df.select(*columns, F.lit(flag).alias("is_logged"))
        for df, flag in [(events_df, False), (logged_df, True)]
    )
    is_logged = F.col("is_logged")
    load_dts = F.col("load_dts")
    event_time = F.col("event_time")
    timeline = Timeline.of(
        combined_df,
        [driving_key],
        ["load_dts"],
        ["is_logged", "event_time", "update_id"],
        hot_keys,
    ).look(
        newest_event=max_before(event_time),
        last_logged_dts=aggregate_over_key(F.max, F.when(is_logged, load_dts)),
    )
    is_late = (event_time < F.col("newest_event")) | (
        load_dts < F.col("last_logged_dts")
    )
    unlogged_df = timeline.rows().where(~is_logged)
    return unlogged_df.select(*columns, is_late.eqNullSafe(True).alias("is_late"))


def build_effectivity_rows(
    log_df: DataFrame, effectivity: EffectivitySatellite
) -> DataFrame:
    """Build satellite rows from ``log_df``, which must contain all events for its driving keys.

    An initial or changed state adds an opening row. The next change adds a closing row, a copy of
    the opening row with ``effective_to`` set. For example, the states X, Y, X produce five rows.
    """
    on_time_df = log_df.where(~F.col("is_late"))
    opening_df = (
        Timeline.of(on_time_df, [effectivity.subject], ["load_dts"])
        .changes([effectivity.state])
        .look(successor=lead_value(F.struct("load_dts", "record_source", "event_time")))
        .within(effectivity.state)
        .look(reopened_dts=lead_value(F.col("load_dts")))
        .rows()
        .withColumn(effectivity.link.table.key, hash_key(*effectivity.link.sources))
    )
    is_closed = F.col("successor").isNotNull()
    closing_flags = F.when(is_closed, F.lit([False, True])).otherwise(F.lit([False]))

    def select_by_row_type(opening_col: str, closing_col: str) -> Column:
        return F.when(F.col("is_closing"), F.col(closing_col)).otherwise(
            F.col(opening_col)
        )

    return (
        opening_df.withColumn("is_closing", F.explode(closing_flags))
        .withColumns(
            {
                "load_dts": select_by_row_type("load_dts", "successor.load_dts"),
                "load_end_dts": select_by_row_type(
                    "successor.load_dts", "reopened_dts"
                ),
                "record_source": select_by_row_type(
                    "record_source", "successor.record_source"
                ),
                "effective_from": F.col("event_time"),
                "effective_to": F.when(
                    F.col("is_closing"), F.col("successor.event_time")
                ),
            }
        )
        .withColumn("hash_diff", hash_diff(effectivity.payload))
        .select(effectivity.table.columns)
    )


def build_initial_effectivity_rows(
    log_df: DataFrame, effectivity: EffectivitySatellite
) -> DataFrame:
    """Build satellite rows from a log with one event per driving key.

    Equivalent to ``build_effectivity_rows`` for such a log, but requires no sort.
    """
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    opening_df = log_df.withColumns(
        {
            effectivity.link.table.key: hash_key(*effectivity.link.sources),
            "load_end_dts": null_timestamp,
            "effective_from": F.col("event_time"),
            "effective_to": null_timestamp,
        }
    )
    hashed_df = opening_df.withColumn("hash_diff", hash_diff(effectivity.payload))
    return hashed_df.select(effectivity.table.columns)


def find_effectivity_changes(
    df: DataFrame, effectivity: EffectivitySatellite, stored_df: DataFrame
) -> DataFrame:
    """Return the ``build_effectivity_rows`` rows that are ``ADDED`` or ``CLOSED`` in this load.

    The outcome is determined by comparing ``df`` with the stored satellite.
    """
    primary_key = list(effectivity.table.primary_key)
    existing_df = stored_df.select(
        *primary_key, F.col("load_end_dts").isNull().alias("was_open")
    )
    outcome = F.when(F.col("was_open").isNull(), ADDED).when(
        F.col("was_open") & F.col("load_end_dts").isNotNull(), CLOSED
    )
    # hash_diff does not compress, so drop it before the shuffle and recompute it afterwards.
    joined_df = (
        df.drop("hash_diff")
        .join(existing_df, primary_key, "left")
        .withColumn("outcome", outcome)
    )
    changes_df = joined_df.where(F.col("outcome").isNotNull()).drop("was_open")
    return changes_df.withColumn("hash_diff", hash_diff(effectivity.payload))


def get_effective_intervals(stored_df: DataFrame) -> DataFrame:
    """Return one satellite row per interval: its closing row, or its opening row if still open."""
    return stored_df.where(
        F.col("effective_to").isNotNull() | F.col("load_end_dts").isNull()
    )


def get_open_intervals(stored_df: DataFrame) -> DataFrame:
    """Return the satellite row for the current state of each driving key."""
    return get_effective_intervals(stored_df).where(F.col("effective_to").isNull())
