"""Tests for text statistics and frequency-based boilerplate line removal."""

from collections import Counter

import duckdb
import pytest

from parcelvault.llm import text_statistics
from parcelvault.llm.expected_sql import LINE_FREQUENCY_RULES
from parcelvault.llm.line_frequency import LineLimits, remove_frequent_lines
from parcelvault.llm.queries import line_frequency_rules
from parcelvault.llm.text_statistics import with_text_statistics
from tests.llm.corpora import (
    EXTENDED_EDGE_CASE_DOCUMENTS,
    document,
    create_corpus_df,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, sort_rows, collect_sorted

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = ("clean_text", "removed_lines", "removed_words", "depleted")


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize("hash_bits", [32, 2])
def test_statistics_match_reference_despite_hash_collisions(
    spark, monkeypatch, hash_bits
):
    monkeypatch.setattr(text_statistics, "_START_BITS", 64 - hash_bits)
    repetitive_docs = [
        document(n, " ".join(generate_text(n, 20, "ab").replace(" ", "")))
        for n in range(20)
    ]
    rows = [
        *EXTENDED_EDGE_CASE_DOCUMENTS,
        *repetitive_docs,
        document(0, generate_text("sparse", 3000, "ab")),
    ]
    result_df = with_text_statistics(create_corpus_df(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS, "words"
    )
    assert collect_sorted(result_df) == sort_rows(
        (r[0], *reference_counts(r[1]), "extra words") for r in rows
    )


def test_removes_lines_over_host_or_corpus_limit_and_flags_depleted_documents(spark):
    rows = [
        document(1, "Page 1 of 9\nfirst own line with many words", source="a"),
        document(2, "second own line here\n\npage 22, OF  30!", source="a"),
        document(3, "PAGE 3 OF 4\nthird", source="a"),
        document(4, "Page 1 of 9\nfourth", source="b"),
        document(5, "again\nagain\nagain\nagain", source="b"),
        *(
            document(10 + n, f"legal\n{'xyzvw'[n]} text", source=f"host {n}")
            for n in range(5)
        ),
        *(document(20 + n, "no host", source=None) for n in range(3)),
        *[document(30, "repeated row\nlegal", source="c")] * 3,
    ]
    cleaned_df = remove_frequent_lines(create_corpus_df(spark, rows), LineLimits(2, 4))
    assert collect_sorted(cleaned_df.select("doc_id", *RESULT_COLUMNS)) == [
        (1, "first own line with many words", 1, 4, False),
        (2, "second own line here\n", 1, 4, False),
        (3, "third", 1, 4, True),
        (4, "Page 1 of 9\nfourth", 0, 0, False),
        (5, "again\nagain\nagain\nagain", 0, 0, False),
        *((10 + n, f"{'xyzvw'[n]} text", 1, 1, False) for n in range(5)),
        *((20 + n, "", 1, 2, True) for n in range(3)),
        *[(30, "repeated row", 1, 1, False)] * 3,
    ]


def test_preserves_edge_case_rows_and_passthrough_columns(spark):
    docs_df = create_corpus_df(spark, EXTENDED_EDGE_CASE_DOCUMENTS)
    passthrough_columns = [
        name for name in docs_df.columns if name not in RESULT_COLUMNS
    ]
    expected = [
        (*r, r[1] or "", 0, 0, not split_words(r[1]))
        for r in collect_sorted(docs_df.select(passthrough_columns))
    ]
    assert (
        collect_sorted(
            remove_frequent_lines(docs_df).select(*passthrough_columns, *RESULT_COLUMNS)
        )
        == expected
    )


@pytest.mark.parametrize("corpus", ["delivered", "odd_corpus"])
def test_line_frequency_rules_match_reference_sql(
    request, spark, corpus, capsys, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    corpus_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = connection.sql(LINE_FREQUENCY_RULES).to_arrow_table()
    result_df = line_frequency_rules(spark, corpus_dir)
    assert_same_rows(result_df, expected)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan
    assert "text#" not in plan[: plan.index("Exchange")].replace("clean_text#", "")
