"""Tests for the invariants, distributions and reproducibility of the sample data."""

import math
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from parcelvault.functions.draws import hash_bucket, weighted_category
from parcelvault.plans import sample
from parcelvault.plans.sample import words
from parcelvault.plans.sample.build import build_sample_star
from parcelvault.plans.sample.shipments import build_shipment_fact
from parcelvault.plans.sample.sizes import SampleSizes
from parcelvault.sources.warehouse import Warehouse
from tests.support import create_df, collect_sorted

STATUS_PERCENT = dict(enumerate([2, 5, 5, 5, 5, 65, 3, 3, 2, 2, 2, 1], start=1))


def assert_proportions(values, weights):
    """Assert that value frequencies are proportional to the weights, within sampling error."""
    counts = Counter(values)
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        expected = counts.total() * weight / sum(weights.values())
        assert abs(counts[value] - expected) <= 4.5 * math.sqrt(expected) + 3, value


def assert_uniform(values, low, high):
    """Assert that integers are uniformly distributed over [low, high], using up to ten bins."""
    values = list(values)
    assert low <= min(values) and max(values) <= high

    def bin_index(value):
        return (value - low) * 10 // (high - low + 1)

    assert_proportions(
        map(bin_index, values), Counter(map(bin_index, range(low, high + 1)))
    )


def test_hash_bucket_stays_in_range_for_extreme_keys(spark):
    keys_df = create_df(spark, "key bigint", [(0,), (-1,), (2**63 - 1,), (-(2**63),)])
    assert all(
        0 <= bucket < 7
        for (bucket,) in keys_df.select(hash_bucket(F.col("key"), 1, 7)).collect()
    )


def test_status_is_determined_by_uniform_draw(spark, delivered):
    rows = sample.shipment_status_draws(spark, delivered).collect()
    status_order = (6, 4, 5, 3, 2, 7, 8, 1, 9, 10, 11, 12)
    status_by_draw = [
        status for status in status_order for _ in range(STATUS_PERCENT[status])
    ]
    assert all(row.category == status_by_draw[row.draw] for row in rows)
    assert_proportions((row.draw for row in rows), dict.fromkeys(range(100), 1))


def test_weighted_category_accepts_arbitrary_labels_and_weights(spark):
    weights = {"control": 6, "never": 0, "trial": 1}
    labels_df = spark.range(5000).select(weighted_category(F.col("id"), 5, weights))
    assert_proportions((label for (label,) in labels_df.collect()), weights)


def test_shipment_fact_is_independent_of_partitioning(spark):
    def build_fact_rows(num_partitions):
        keys_df = spark.range(1, 500, numPartitions=num_partitions).toDF("shipment_key")
        return collect_sorted(build_shipment_fact(keys_df, SampleSizes()))

    assert build_fact_rows(1) == build_fact_rows(7)


def test_rebuild_overwrites_previous_sample(spark):
    warehouse = Warehouse(spark)
    build_sample_star(warehouse, SampleSizes(30, 30, 300))
    report_df = build_sample_star(warehouse, SampleSizes(20, 10, 100))
    assert ("fact_shipments", 100, 0) in collect_sorted(report_df)


def test_sample_sizes_rejects_shipments_without_customers():
    with pytest.raises(ValueError, match="at least one"):
        SampleSizes(customers=0)
