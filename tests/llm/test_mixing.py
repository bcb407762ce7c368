"""Test source mixing against a sort-based fair queueing reference and hand-computed targets."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from parcelvault.llm.columns import document_key
from parcelvault.llm.mixing import round_robin_weights, apply_mix, plan_mix
from parcelvault.llm.queries import plan_training_mix
from tests.llm.corpora import (
    EXTENDED_EDGE_CASE_DOCUMENTS,
    document,
    create_corpus_df,
    split_words,
)
from tests.support import sort_rows, collect_sorted

# Sorted by code point with nulls last, these sources get weights 3, 1, 2 and 3.
SIZES = {"Z": 200, "a": 6000, "é": 1800, None: 2000}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [name for name, size in SIZES.items() for _ in range(size // 10)]
    rows = [
        document(n, "w " * (5 + n % 2 * 10), source=name)
        for n, name in enumerate(sources)
    ]
    return create_corpus_df(spark, rows)


@pytest.fixture(scope="module")
def mix(docs):
    return plan_training_mix(docs)


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(mix):
    source_totals = (
        mix.report.groupBy("source", "source_size", "target").sum("taken").collect()
    )
    targets = {"Z": 400, "a": 7000, "é": 3600, None: 4000}
    assert {name: (size, target) for name, size, target, _ in source_totals} == {
        name: (SIZES[name], pytest.approx(target)) for name, target in targets.items()
    }
    assert all(abs(taken - target) <= 15 for _, _, target, taken in source_totals)
    assert mix.report.where("taken > 2 * size or taken != copies * size").isEmpty()


def test_schedule_matches_global_sort(docs, mix):
    targets = dict(mix.report.select("source", "target").distinct().collect())
    entries_df = docs.select("doc_id", "source", "text", document_key().alias("key"))
    epochs_df = entries_df.withColumn("epoch", F.explode(F.lit([1, 2])))
    queue = epochs_df.orderBy("epoch", F.xxhash64("key", "epoch", F.lit(0))).collect()
    words_by_source, timed_entries = Counter(), []
    for entry in queue:
        words_by_source[entry.source] += (size := len(split_words(entry.text)))
        finish_time = words_by_source[entry.source] / targets[entry.source]
        timed_entries.append((finish_time, entry.doc_id, entry.epoch, size))
    positions = accumulate(entry[-1] for entry in sorted(timed_entries))
    expected = [
        (*entry[:3], end)
        for entry, end in zip(sorted(timed_entries), positions)
        if end <= 15_000
    ]
    assert (
        collect_sorted(mix.schedule.select("finish", "key.doc_id", "epoch", "position"))
        == expected
    )


def test_slice_of_mix_preserves_source_proportions(docs, mix):
    slice_df = apply_mix(docs, mix, "position").where("position between 3001 and 6000")
    words_by_source = Counter()
    for row in slice_df.collect():
        words_by_source[row.source] += len(split_words(row.text))
    assert words_by_source == pytest.approx(
        {"Z": 80, "a": 1400, "é": 720, None: 800}, abs=30
    )


def test_preserves_edge_case_rows_and_drops_rows_without_words(spark):
    docs = create_corpus_df(spark, EXTENDED_EDGE_CASE_DOCUMENTS)
    mix = plan_mix(docs, round_robin_weights(1), budget_share=5, max_epochs=2)
    sizes = [(row[0], len(split_words(row[1]))) for row in EXTENDED_EDGE_CASE_DOCUMENTS]
    assert collect_sorted(mix.report.select("doc_id", "taken")) == sort_rows(
        (i, 2 * n) for i, n in sizes
    )
    non_empty_rows = [row for row in collect_sorted(docs) if split_words(row[1])]
    assert collect_sorted(apply_mix(docs, mix)) == sort_rows(non_empty_rows * 2)


def test_excludes_sources_with_null_weight(docs):
    mix = plan_mix(
        docs, lambda name, _: F.when(name == "a", 1), budget_share=0.3, max_epochs=1
    )
    ((source, taken),) = (
        mix.report.where("taken > 0").groupBy("source").sum("taken").collect()
    )
    assert (source, taken) == ("a", pytest.approx(3000, abs=15))
