"""Test lattice likelihoods against a brute-force enumeration of all segmentations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelvault.llm.lattice import END_TOKEN, UnigramModel
from parcelvault.llm.lm_scoring import read_vocabulary, score_documents
from tests.llm.corpora import (
    EXTENDED_EDGE_CASE_DOCUMENTS,
    ascii_lower,
    document,
    create_corpus_df,
    generate_text,
    split_words,
)
from tests.support import sort_rows, collect_sorted

PIECES = {
    b" ": 1,
    b"a": 4,
    b"b": 3,
    b" a": 2,
    b"ab": 5,
    b"ba": 1,
    b"abab": 2,
    b" abba": 1,
}
TOY_MODEL = UnigramModel.of(PIECES, end=1)
WORDS = [
    "a",
    "b",
    "ab",
    "abba",
    "ababab",
    "bbbb",
    "aabab",
    *("ab" * 6 + "a" * n for n in range(4)),
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return read_vocabulary(str(tokenizer_dir / "piece_bpe_32k.model"))


def enumerate_segmentations(data: bytes) -> list[list[bytes]]:
    prefixes = [piece for piece in PIECES if data.startswith(piece)]
    return (
        [
            [p, *tail]
            for p in prefixes
            for tail in enumerate_segmentations(data[len(p) :])
        ]
        if data
        else [[]]
    )


def chance(pieces):
    return math.prod(PIECES[piece] / 20 for piece in pieces)


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        sum(map(chance, enumerate_segmentations(f" {word}".encode()))) for word in WORDS
    ]
    actual = TOY_MODEL.log_marginals(pa.array([*WORDS, END_TOKEN]))
    assert np.exp(actual) == pytest.approx([*expected, 1 / 20])


def test_expected_counts_weight_segmentations_by_probability():
    expected = Counter()
    for frequency, word in enumerate(WORDS, start=1):
        segmentations = enumerate_segmentations(f" {word}".encode())
        for segmentation in segmentations:
            for piece in segmentation:
                expected[piece] += (
                    frequency * chance(segmentation) / sum(map(chance, segmentations))
                )
    actual = TOY_MODEL.expected_counts(
        pa.array([*WORDS, END_TOKEN]), np.arange(1, len(WORDS) + 2)
    )
    assert actual == pytest.approx(
        [len(WORDS) + 1, *(expected[piece] for piece in PIECES)]
    )


def test_long_words_do_not_underflow():
    lengths = np.array([5000, 4999, 4700])
    actual = TOY_MODEL.log_marginals(pa.array(["b" * length for length in lengths]))
    assert actual == pytest.approx(math.log(1 / 20) + lengths * math.log(3 / 20))


def test_vocabulary_is_normalized_and_scores_real_words_higher(vocabulary):
    assert np.exp(vocabulary.log_probs).sum() == pytest.approx(1)
    real, shuffled, unseen = vocabulary.log_marginals(
        pa.array(["because", "ucbesae", "𓀀𓀁"])
    )
    assert real > shuffled > unseen > -np.inf


@pytest.mark.parametrize("common_tokens", [0, 50])
def test_scores_match_reference_for_any_broadcast_size(
    spark, vocabulary, common_tokens
):
    def is_held_out(row):
        return row[0] is not None and row[0] > 8

    def tokenize(row):
        return [*split_words(ascii_lower(row[1])), END_TOKEN]

    train_counts = Counter(
        t
        for row in EXTENDED_EDGE_CASE_DOCUMENTS
        if not is_held_out(row)
        for t in tokenize(row)
    )
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    expected = sort_rows(
        (
            *(
                row[0],
                is_held_out(row),
                len(tokens),
                sum(t in train_counts for t in tokens),
                train_counts.total(),
            ),
            sum(
                math.log10((train_counts[token] + 0.5) / smoothed_total)
                for token in tokens
            ),
            vocabulary.log_marginals(pa.array(tokens)).sum() / math.log(10),
        )
        for row, tokens in zip(
            EXTENDED_EDGE_CASE_DOCUMENTS, map(tokenize, EXTENDED_EDGE_CASE_DOCUMENTS)
        )
    )
    docs_df = create_corpus_df(spark, EXTENDED_EDGE_CASE_DOCUMENTS)
    held_out = F.col("doc_id") > 8
    result_df = score_documents(
        docs_df, vocabulary, held_out, 0, common_tokens=common_tokens
    )
    assert collect_sorted(result_df) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


def test_adaptation_improves_held_out_score_without_data_leakage(spark, vocabulary):
    training_docs = [document(n, generate_text(n, 2000)) for n in range(1, 6)]
    held_out_doc = document(0, generate_text("unseen"))

    def score_with_extra_held_out_text(extra_text):
        docs_df = create_corpus_df(
            spark, [*training_docs, held_out_doc, document(-1, extra_text)]
        )
        return (
            score_documents(docs_df, vocabulary, F.col("doc_id") <= 0)
            .where("doc_id = 0")
            .first()
        )

    unadapted_score = vocabulary.log_marginals(
        pa.array(split_words(held_out_doc[1]))
    ).sum() / math.log(10)
    score = score_with_extra_held_out_text("zzz " * 5000).score
    assert score > unadapted_score
    assert score == pytest.approx(
        score_with_extra_held_out_text(held_out_doc[1] * 50).score
    )
