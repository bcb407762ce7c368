"""Shipment status history in business time: late-arriving rows are ordered by event time."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelvault.functions.dates import (
    date_from_key,
    day_literal,
    explode_date_range,
    timestamp_ntz_literal,
    seconds_between,
)
from parcelvault.functions.frames import max_row_per_key, record
from parcelvault.model.feeds import SHIPMENT_UPDATES
from parcelvault.model.star import DIM_STATUS
from parcelvault.operators.joins import lookup
from parcelvault.operators.ordering import exact_median
from parcelvault.operators.timeline import Timeline, lead_value, sum_before
from parcelvault.plans.staging import EVENT_ORDER, extract_status_events
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.scratch import pin


def _events(inputs: Inputs) -> DataFrame:
    return extract_status_events(inputs.read(SHIPMENT_UPDATES), inputs)


def build_status_intervals(events_df: DataFrame) -> DataFrame:
    """Collapse each shipment's consecutive events with the same ``status_key`` into intervals.

    ``step`` numbers the intervals from 1. ``effective_from`` is the start of the interval, while
    ``effective_to`` and ``next_status_key`` are the start and status of the next one. Both are
    null for the last interval.
    """
    status_df = events_df.select("tracking_number", *EVENT_ORDER, "status_key")
    status_changes = Timeline.of(status_df, ["tracking_number"], EVENT_ORDER).changes(
        ["status_key"]
    )
    intervals = status_changes.look(
        earlier_runs=sum_before(F.lit(1)),
        next=lead_value(F.struct("event_time", "status_key")),
    )
    return intervals.rows().select(
        "tracking_number",
        (F.col("earlier_runs") + 1).cast("int").alias("step"),
        "status_key",
        F.col("event_time").alias("effective_from"),
        F.col("next.event_time").alias("effective_to"),
        F.col("next.status_key").alias("next_status_key"),
    )


def status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each shipment's statuses as intervals without gaps or overlaps."""
    inputs = Inputs(spark, data_dir)
    return lookup(
        build_status_intervals(_events(inputs)), inputs.read(DIM_STATUS), "status_key"
    ).select(
        "tracking_number",
        "step",
        "status_key",
        "status_code",
        "status_category",
        "is_terminal",
        "effective_from",
        "effective_to",
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions per status pair and summarize the hours spent in the preceding status."""
    inputs = Inputs(spark, data_dir)
    codes_df = inputs.read(DIM_STATUS).select("status_key", "status_code")
    transitions_df = build_status_intervals(_events(inputs))
    transitions_df = lookup(
        transitions_df,
        codes_df.toDF("status_key", "from_status"),
        "status_key",
        "inner",
    )
    transitions_df = lookup(
        transitions_df,
        codes_df.toDF("next_status_key", "to_status"),
        "next_status_key",
        "inner",
    )

    group_keys = ["from_status", "to_status"]
    hours = (
        seconds_between(F.col("effective_from"), F.col("effective_to")).cast("double")
        / 3600
    )
    durations_df = pin(
        transitions_df.select(*group_keys, "tracking_number", hours.alias("hours"))
    )
    stats_df = durations_df.groupBy(group_keys).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("tracking_number").alias("shipments"),
        F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"),
    )
    return stats_df.join(
        exact_median(durations_df, group_keys, "hours", "median_hours"), group_keys
    ).select(
        *group_keys,
        "transitions",
        "shipments",
        "mean_hours",
        "median_hours",
        "max_hours"
    )


def _ceil_to_date(moment: Column) -> Column:
    """Round a timestamp up to the first date that starts at or after it."""
    return F.date_add((moment - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), 1)


def daily_status_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 12, 31),
) -> DataFrame:
    """Count the shipments in each non-terminal status at the start of every day.

    Each interval emits +1 on the first day it covers and -1 on the first day it no longer covers.
    The backlog is the running sum of these deltas, which avoids exploding intervals by day.
    """
    inputs = Inputs(spark, data_dir)
    delta_structs = (
        record(day=_ceil_to_date(F.col(bound)), change=F.lit(delta))
        for bound, delta in {"effective_from": 1, "effective_to": -1}.items()
    )
    daily_deltas_df = (
        build_status_intervals(_events(inputs))
        .select("status_key", F.inline(F.array(*delta_structs)))
        .where(F.col("day") <= day_literal(last_day))
        .groupBy(
            F.greatest("day", day_literal(first_day)).alias("snapshot_date"),
            "status_key",
        )
        .agg(F.sum("change").alias("change"))
    )
    non_terminal_df = inputs.read(DIM_STATUS).where(~F.col("is_terminal"))
    date_spine_df = non_terminal_df.withColumn(
        "snapshot_date", explode_date_range(first_day, last_day)
    )
    running_window = Window.partitionBy("status_key").orderBy("snapshot_date")
    return date_spine_df.join(
        daily_deltas_df, ["snapshot_date", "status_key"], "left"
    ).select(
        "snapshot_date",
        "status_key",
        "status_code",
        F.sum(F.coalesce("change", F.lit(0))).over(running_window).alias("shipments"),
    )


def status_as_of_bitemporal(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2026, 7, 1)
) -> DataFrame:
    """Return each shipment's status at a point in time, both as known then and as known now."""
    event = F.struct(*EVENT_ORDER, "status_code")
    known_then = F.max(
        F.when(F.col("load_dts") <= timestamp_ntz_literal(moment), event)
    )["status_code"]
    known_now = F.max(event)["status_code"]
    return (
        _events(Inputs(spark, data_dir))
        .where(F.col("event_time") <= timestamp_ntz_literal(moment))
        .groupBy("tracking_number")
        .agg(
            known_then.alias("status_known_then"),
            known_now.alias("status_known_now"),
            (~known_then.eqNullSafe(known_now)).alias("was_revised"),
        )
    )


def overdue_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shipments in a non-terminal status past their due date, as of the latest load."""
    inputs = Inputs(spark, data_dir)
    report_date = (
        inputs.read(SHIPMENT_UPDATES).agg(F.max("load_dts").cast("date")).scalar()
    )
    ship_date = date_from_key(F.col("ship_date_key"))
    return (
        max_row_per_key(_events(inputs), ["tracking_number"], EVENT_ORDER)
        .where(~F.col("is_terminal"))
        .withColumn("due_date", F.date_add(ship_date, "transit_days_planned"))
        .withColumn("days_overdue", F.datediff(report_date, "due_date"))
        .where(F.col("days_overdue") > 0)
        .select(
            "tracking_number", "status_code", "carrier_key", "due_date", "days_overdue"
        )
    )
