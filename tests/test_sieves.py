"""Tests that Bloom filters have few false positives and, even if saturated, no false negatives."""

import pytest
from pyspark.sql import DataFrame

from parcelvault.sources import sieves, sizes
from parcelvault.sources.sieves import BloomFilter
from tests.support import create_df, collect_sorted


def test_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(spark.range(20_000), ["id"])
    filtered_df = bloom_filter.sift(spark.range(100_000), ["id"])
    assert filtered_df.where("id < 20000").count() == 20_000
    assert filtered_df.count() < 20_100


@pytest.mark.parametrize("words", [1, 2**18])
def test_deduplicating_only_repeated_keys_removes_all_duplicates(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sizes, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(sieves, "_WORDS", words)
    df = create_df(
        spark, "key bigint", [(key,) for key in [*range(500), *range(40), None, None]]
    )
    deduplicated_df = BloomFilter.of_repeated(df, ["key"]).divert(
        df, ["key"], DataFrame.distinct
    )
    assert collect_sorted(deduplicated_df) == collect_sorted(df.distinct())
