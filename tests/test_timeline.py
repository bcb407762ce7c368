"""Tests that Timeline matches a per-key Python loop, regardless of which keys are split as hot."""

import random
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from parcelvault.operators import timeline
from parcelvault.operators.hot_keys import (
    ALL_KEYS_HOT,
    HOT_KEY_ROWS_SETTING,
    NO_HOT_KEYS,
    HotKeys,
)
from parcelvault.operators.ordering import as_of_join, exact_median, add_row_numbers
from parcelvault.operators.timeline import Timeline
from parcelvault.sources import sizes
from tests.support import create_df, sort_rows, collect_sorted

EVENTS_SCHEMA = "key string, at int, rank int, value int"


@pytest.fixture(scope="module")
def events():
    """Return rows with one hot key, a null key, tied timestamps, null values and duplicates."""
    rng = random.Random(1)
    keys = ["hot"] * 12 + [None, *"abcdefghij"]
    rows = [
        (rng.choice(keys), rng.randrange(150), rank, rng.choice([None, 1, 1, 2, 9]))
        for rank in range(400)
    ]
    return [*rows, *rows[:40], ("single", 0, 0, None)]


def reference_histories(events):
    """Return each key's rows in time order, keeping the highest-ranked row per timestamp."""
    deduplicated = {row[:2]: row for row in sort_rows(events)}
    return [
        list(rows) for _, rows in groupby(deduplicated.values(), key=lambda row: row[0])
    ]


@pytest.fixture(
    params=[NO_HOT_KEYS, ALL_KEYS_HOT, None], ids=["plain", "sliced", "sampled"]
)
def lined_up(request, spark, events, hot_keys):
    return Timeline.of(
        create_df(spark, EVENTS_SCHEMA, events),
        ["key"],
        ["at"],
        ["rank"],
        request.param,
    )


def test_window_functions_match_reference(lined_up, events):
    at, value = F.col("at"), F.col("value")
    windowed = lined_up.look(
        before=timeline.lag_value(at),
        after=timeline.lead_value(at),
        known=timeline.last_non_null_before(value),
        greatest=timeline.max_before(value),
        total=timeline.sum_before(value),
        end=timeline.aggregate_over_key(F.max, at),
    )
    expected = []
    for rows in reference_histories(events):
        times = [None, *(row[1] for row in rows), None]
        for i, row in enumerate(rows):
            prior_values = [
                prior_row[3] for prior_row in rows[:i] if prior_row[3] is not None
            ]
            aggregates = (
                (prior_values[-1], max(prior_values), sum(prior_values))
                if prior_values
                else (None, None, 0)
            )
            expected.append((*row, times[i], times[i + 2], *aggregates, times[-2]))
    assert collect_sorted(windowed.rows()) == sort_rows(expected)


def test_change_detection_then_lead_within_subpartition(lined_up, events):
    changes = (
        lined_up.changes(["value"])
        .within("value")
        .look(again=timeline.lead_value(F.col("at")))
    )
    expected = []
    for rows in reference_histories(events):
        run_starts = [next(run) for _, run in groupby(rows, key=lambda row: row[3])]
        for i, row in enumerate(run_starts):
            next_run_at = next(
                (
                    later_row[1]
                    for later_row in run_starts[i + 1 :]
                    if later_row[3] == row[3]
                ),
                None,
            )
            expected.append((*row, next_run_at))
    assert collect_sorted(changes.rows()) == sort_rows(expected)


def test_hot_keys_are_exactly_those_at_or_above_threshold(spark, events, hot_keys):
    df = create_df(spark, EVENTS_SCHEMA, events)
    _, hot_df = HotKeys.of(df, ["key"]).split(df, ["key"])
    counts = Counter(row[:1] for row in events)
    frequent_keys = sort_rows(key for key, count in counts.items() if count >= hot_keys)
    assert ("hot",) in frequent_keys and len(frequent_keys) < len(counts)
    assert collect_sorted(hot_df.select("key").distinct()) == frequent_keys


def test_falls_back_to_all_keys_hot_above_broadcast_limit(
    spark, configure, monkeypatch
):
    configure({HOT_KEY_ROWS_SETTING: 1})
    assert HotKeys.of(spark.range(2000), ["id"]).hashes.count() == 2000
    monkeypatch.setattr(sizes, "MAX_BROADCAST_KEYS", 1999)
    assert HotKeys.of(spark.range(2000), ["id"]) == ALL_KEYS_HOT


def test_skewed_key_is_spread_across_partitions(spark):
    row_count = 900_000
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    df = spark.range(row_count).withColumn("key", skewed_key)
    lagged_df = (
        Timeline.of(df, ["key"], ["id"])
        .look(before=timeline.lag_value(F.col("id")))
        .rows()
    )
    partition_sizes = (
        lagged_df.groupBy(F.spark_partition_id()).agg(F.count("before")).collect()
    )
    assert max(size for _, size in partition_sizes) < row_count / 5


def test_row_numbers_are_consecutive_in_code_point_order(spark):
    ids = [f"{prefix}{n}" for prefix in ("a", "Z", "é", "￿", "📦") for n in range(40)]
    numbered_df = add_row_numbers(
        create_df(spark, "id string", [(id_,) for id_ in ids]), "id", "number"
    )
    assert collect_sorted(numbered_df) == [
        (id_, n) for n, id_ in enumerate(sorted(ids), start=1)
    ]


@pytest.mark.usefixtures("hot_keys")
def test_exact_median(spark):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randrange(60)) for _ in range(size)]
        for size in (1, 2, 7, 200, 301)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_median(
        create_df(spark, "key int, value double", rows), ["key"], "value", "median"
    )
    assert collect_sorted(medians_df) == [
        (size, statistics.median(values)) for size, values in groups.items()
    ]


def test_as_of_join_uses_effective_version_even_if_value_is_null(spark):
    events = [(1, "a", 0), (2, "a", 10), (3, "a", 25), (4, "b", 50), (5, None, 50)]
    versions = [
        ("a", 10, 1, "lost"),
        ("a", 10, 2, "won"),
        ("a", 20, 3, None),
        ("a", 30, 4, "next"),
    ]
    joined_df = as_of_join(
        create_df(spark, "id int, key string, at int", events),
        create_df(spark, "key string, load_dts int, rank int, value string", versions),
        key="key",
        at="at",
        event_id="id",
        prefer=["rank"],
    )
    assert [row[-1] for row in collect_sorted(joined_df)] == [
        None,
        "won",
        None,
        None,
        None,
    ]
