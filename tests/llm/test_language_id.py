"""Test PPM code lengths against a reference implementation, and accuracy on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from parcelvault.llm import context_trees, language_id, tables
from parcelvault.llm.language_id import (
    identify_languages,
    predict_language,
    train_language_models,
)
from parcelvault.llm.queries import language_predictions
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EXTENDED_EDGE_CASE_DOCUMENTS,
    apply_to_texts,
    document,
    create_corpus_df,
    generate_text,
)
from tests.support import sort_rows, collect_sorted


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(create_corpus_df(spark, EXTENDED_EDGE_CASE_DOCUMENTS))


def iter_byte_contexts(text):
    data = b"   " + text.encode()
    for pos in range(3, len(data)):
        yield [data[pos - order : pos] for order in (3, 2, 1, 0)], data[pos]


def counted(lang):
    counts = defaultdict(Counter)
    for text in (
        row[1] or "" for row in EXTENDED_EDGE_CASE_DOCUMENTS if row[2] == lang
    ):
        for contexts, byte in iter_byte_contexts(text):
            for context in contexts:
                counts[context][byte] += 1
    return counts


def reference_bit_cost(counts, contexts, byte):
    escape_prob, excluded = 1.0, set()
    for byte_counts in filter(None, map(counts.get, contexts)):
        total = sum(
            count for symbol, count in byte_counts.items() if symbol not in excluded
        ) + len(byte_counts)
        if byte in byte_counts:
            return -math.log2(escape_prob * byte_counts[byte] / total)
        escape_prob *= len(byte_counts) / total
        excluded |= set(byte_counts)
    return -math.log2(escape_prob / (256 - len(excluded)))


def test_code_lengths_match_reference_across_batch_boundaries(models, monkeypatch):
    monkeypatch.setattr(context_trees, "_GRAMS_AT_ONCE", 97)
    texts = [
        generate_text("unseen"),
        "Qu'ils zz",
        *(text for text in EDGE_CASE_TEXTS[1:] if len(text) < 5000),
    ]
    expected = [
        [
            sum(reference_bit_cost(counts, *gram) for gram in iter_byte_contexts(text))
            for text in texts
        ]
        for counts in map(counted, ["de", "en"])
    ]
    assert models.code_lengths(pa.array(texts)).T == pytest.approx(np.array(expected))


def reference_identify_language(counts_by_lang, text):
    if not any(map(str.isalpha, text or "")):
        return "und", 0, None
    gram_counts = Counter(
        (tuple(contexts), byte) for contexts, byte in iter_byte_contexts(text)
    )
    bits_by_lang = {
        lang: sum(
            count * reference_bit_cost(counts, *gram)
            for gram, count in gram_counts.items()
        )
        for lang, counts in counts_by_lang.items()
    }
    best_lang = min(bits_by_lang, key=bits_by_lang.get)
    normalizer = sum(
        2 ** (bits_by_lang[best_lang] - bits) for bits in bits_by_lang.values()
    )
    return best_lang, 1 / normalizer, bits_by_lang[best_lang] / len(text.encode())


@pytest.mark.parametrize("broadcast_nodes", [0, 500, 10**6])
def test_predictions_match_reference_for_any_broadcast_size(
    spark, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(language_id, "_GRAMS_PER_SHARD", 1000)
    rows = [
        *EXTENDED_EDGE_CASE_DOCUMENTS,
        document(900, "Qu'ils zz"),
        document(901, generate_text("unseen")),
    ]
    training_df = create_corpus_df(spark, EXTENDED_EDGE_CASE_DOCUMENTS)
    result_df = identify_languages(
        create_corpus_df(spark, rows), training_df, broadcast_nodes=broadcast_nodes
    )
    counts_by_lang = {lang: counted(lang) for lang in ("de", "en")}
    expected = sort_rows(
        (row[0], *reference_identify_language(counts_by_lang, row[1])) for row in rows
    )
    assert collect_sorted(result_df) == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_join_based_scoring_handles_empty_table_and_empty_texts(spark, texts):
    docs_df = create_corpus_df(spark, [document(1, text) for text in texts])
    result_df = identify_languages(
        docs_df, create_corpus_df(spark, [document(1, "some")]), broadcast_nodes=2
    )
    assert collect_sorted(result_df) == [(1, "und", 0, None)] * len(texts)


def test_probabilities_sum_to_one_in_full_and_pruned_trees(spark, models):
    pruned_models = train_language_models(
        create_corpus_df(spark, EXTENDED_EDGE_CASE_DOCUMENTS), max_nodes=300
    )
    assert sum(len(tree.grams) for tree in pruned_models.trees.values()) == 300
    for tree in [*models.trees.values(), *pruned_models.trees.values()]:
        for context in (b"   ", b"xxx", b"ae ", b"\xff\xffa", b"\xff\xff\xff"):
            grams = int.from_bytes(b"\x01" + context + b"\x00") + np.arange(256)
            assert np.exp2(-tree.code_lengths(grams, 3)).sum() == pytest.approx(1)


def test_texts_without_letters_are_undetermined(spark, models):
    texts = [None, "", " 12 !? 📦", "漢", EDGE_CASE_TEXTS[-3]]
    predictions = apply_to_texts(
        spark, lambda text: predict_language(text, models), texts
    )
    assert predictions[:3] == [("und", 0, None)] * 3
    assert all(
        lang in ("de", "en") and 0.5 <= score <= 1 for lang, score, _ in predictions[3:]
    )


@pytest.mark.parametrize(
    ("langs", "expected"), [([None], ("und", 0)), (["b", "a"], ("a", 0.5))]
)
def test_prediction_handles_missing_and_tied_languages(spark, langs, expected):
    trained_models = train_language_models(
        create_corpus_df(spark, [document(1, "same", lang) for lang in langs])
    )
    (prediction,) = apply_to_texts(
        spark, lambda text: predict_language(text, trained_models), ["some"]
    )
    assert prediction[:2] == expected


def test_held_out_accuracy_meets_threshold(spark, delivered):
    predictions_df = language_predictions(spark, delivered).where("held_out")
    held_out_pdf = predictions_df.join(
        tables.read_documents(spark, delivered), "doc_id"
    ).toPandas()
    assert (held_out_pdf.lang == held_out_pdf.lang_pred).mean() >= 0.98
