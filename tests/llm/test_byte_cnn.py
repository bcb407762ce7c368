"""Tests for the byte-level CNN quality classifier: scoring, gradients and training."""

import numpy as np
import pytest

from parcelvault.llm import byte_cnn, tables
from parcelvault.llm.byte_cnn import ByteCnn, quality_score, train_quality_classifier
from parcelvault.llm.queries import quality_predictions
from parcelvault.llm.samples import sample_labelled_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EXTENDED_EDGE_CASE_DOCUMENTS,
    apply_to_texts,
    document,
    create_corpus_df,
    generate_text,
)
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def random_model():
    rng = np.random.default_rng(1)
    return ByteCnn(
        *(rng.normal(0, 0.25, weights.shape) for weights in byte_cnn._init_model(rng))
    )


def reference_chunk_logit(model, chunk):
    windows = [model.embedding[chunk[i : i + 5]].ravel() for i in range(128)]
    activations = np.maximum(
        (windows @ model.filters).max(axis=0) + model.filter_bias, 0
    )
    hidden = np.maximum(activations @ model.hidden + model.hidden_bias, 0)
    return hidden @ model.output + model.output_bias[0]


def reference_score(model, text):
    text_bytes = np.frombuffer((text or "").encode(), np.uint8)
    if not text_bytes.size:
        return 0
    offsets = range(0, max(len(text_bytes) - 64, 1), 64)
    padded = np.append(text_bytes, [0xFF] * 132)
    chunks = (padded[offset : offset + 132] for offset in offsets)
    return 1 / (
        1 + np.exp(-np.mean([reference_chunk_logit(model, chunk) for chunk in chunks]))
    )


def test_scores_match_reference_implementation(spark, random_model):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(0)[:size] for size in (63, 64, 65, 127, 128, 129, 192, 193)),
    ]
    actual = apply_to_texts(
        spark, lambda text: quality_score(text, random_model), texts
    )
    assert actual == pytest.approx(
        [reference_score(random_model, text) for text in texts]
    )


def test_gradients_match_finite_differences(random_model):
    rng = np.random.default_rng(2)
    chunks = rng.integers(256, size=(132, 4), dtype=np.uint8)
    targets = np.array([0, 1])

    def compute_loss(model):
        logits = np.reshape(
            [reference_chunk_logit(model, chunk) for chunk in chunks.T], (2, 2)
        ).mean(axis=1)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    gradients = byte_cnn._compute_gradients(random_model, chunks, targets)
    for name, weights in random_model._asdict().items():
        step = rng.normal(0, 1e-7, weights.shape)
        model_plus, model_minus = (
            random_model._replace(**{name: weights + sign * step}) for sign in (1, -1)
        )
        expected_delta = (getattr(gradients, name) * step).sum()
        assert (
            compute_loss(model_plus) - compute_loss(model_minus)
        ) / 2 == pytest.approx(expected_delta, rel=1e-4), name


def test_held_out_recall_is_high_for_each_class(spark, delivered):
    predictions_df = quality_predictions(spark, delivered).join(
        tables.read_labels(spark, delivered), "doc_id"
    )
    held_out = predictions_df.where("held_out").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_non_empty_text_gets_neutral_score_without_labels(spark):
    labels_df = create_corpus_df(spark, [(1, None, None), (None, 1, 1)], "labels")
    model = train_quality_classifier(
        create_corpus_df(spark, EXTENDED_EDGE_CASE_DOCUMENTS), labels_df
    )
    assert apply_to_texts(
        spark, lambda text: quality_score(text, model), [None, "", "a"]
    ) == [0, 0, 0.5]


def test_sample_respects_limits_and_is_order_independent(spark):
    rows = [document(n % 50, generate_text(n, 10)) for n in range(100)] + [
        document(3, "long " * 1000)
    ]
    labels_df = create_corpus_df(
        spark, [(n, n % 2, None) for n in [*range(5000), 1, 1]], "labels"
    )

    def collect_sample(rows, max_examples, max_bytes):
        docs_df = create_corpus_df(spark, rows)
        return collect_sorted(
            sample_labelled_documents(
                docs_df, labels_df, "quality", max_examples, max_bytes
            )
        )

    assert len(collect_sample(rows, 20, 10**6)) == 20
    byte_limited_sample = collect_sample(rows, 1000, 2000)
    assert 1900 < sum(len(text) for _, text, _ in byte_limited_sample) <= 2000
    assert byte_limited_sample == collect_sample(rows[::-1], 1000, 2000)
