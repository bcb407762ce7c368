"""Tests for secret patterns and the likelihood-ratio model. All credentials here are fake."""

import random
import re
import string
from hashlib import sha256

import pytest

from parcelvault.llm import tables
from parcelvault.llm.queries import secret_findings
from parcelvault.llm.secret_samples import generate_labelled_tokens
from parcelvault.llm.secret_scan import (
    redact_secrets,
    find_secret_spans,
    train_secret_model,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_to_texts, document, write_corpus
from tests.support import create_df, collect_sorted

HEX = "7bd91843d787d9cc88"
ACCESS = "AKIA" + "Q7X2MADEUP4ZK9W3"
HIGH_ENTROPY_TOKEN = "q8ZxT2vLk9Wm4Rb7Jd1XcYp5"

NON_SECRET_TEXT = """
    AbstractSingletonProxyFactoryBean getElementsByClassName internationalization
    MAX_CONNECTIONS_PER_HOST quarterly-report-2024-final src/main/java/org/example
    Donaudampfschifffahrt responsibilities XMLHttpRequestUpload state-of-the-art-results
    test_parse_utf8_string_v2 misunderstandings convertToBase64String ----------------------
""".split()


@pytest.fixture(scope="module")
def model(spark, delivered):
    return train_secret_model(
        generate_labelled_tokens(tables.read_documents(spark, delivered))
    )


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")]
    + [string.ascii_uppercase + "234567", "0123456789ABCDEF"],
)
def test_detects_unseen_random_strings(model, alphabet):
    rng = random.Random(0)
    tokens = ["".join(rng.choices(alphabet, k=rng.randint(20, 44))) for _ in range(500)]
    assert sum(map(model.is_random, tokens)) >= 0.95 * len(tokens)


def test_does_not_flag_unseen_identifiers_and_words(model):
    assert list(filter(model.is_random, NON_SECRET_TEXT)) == []


def test_model_learns_from_labelled_samples(spark):
    rows = [
        ("abababab", True),
        ("xyzxyzxyz", False),
        (None, True),
        ("ab", None),
        ("é📦", False),
    ]
    model = train_secret_model(
        create_df(spark, "token string, is_secret boolean", rows * 30)
    )
    assert (
        model.log_likelihood_ratio("ababab") > 0 > model.log_likelihood_ratio("xyzxyz")
    )


def test_spans_use_code_point_offsets_and_values_are_redacted(spark, model):
    text = f'📦 Token = "{HEX}", {ACCESS} or {HIGH_ENTROPY_TOKEN}== end'
    texts = [text, None, "", "token: short"]
    spans, *other_spans = apply_to_texts(
        spark, lambda column: find_secret_spans(column, model), texts
    )
    assert spans[:2] == [("assign", 2, 29), ("hex", 11, 29)]
    assert spans[2:] == [("access", 32, 52), ("random", 56, 82)]
    assert other_spans == [[]] * 3
    redacted = '📦 Token = "[REDACTED]", [REDACTED] or [REDACTED] end'
    actual = apply_to_texts(
        spark, lambda column: redact_secrets(column, model), [*texts, redacted]
    )
    assert actual == [redacted, *texts[1:], redacted]


def test_assignment_span_includes_key_and_min_length_applies_to_value(spark, model):
    texts = ["my API_KEY: 'open-sesame1' end", "password = 'open-sesame'"]
    actual = apply_to_texts(
        spark, lambda column: find_secret_spans(column, model), texts
    )
    assert actual == [[("assign", 3, 25)], []]


def reference_spans(text):
    assignment_pattern = (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    assignment_pattern += "([A-Za-z0-9+/_.=-]+)"
    matches = {
        "assign": [
            m.span()
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = [
        (start, n, kind, end)
        for n, kind in enumerate(matches)
        for start, end in matches[kind]
    ]
    formatted_spans = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
    return [len(kind_matches) for kind_matches in matches.values()], formatted_spans


def test_secret_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "token",
        "API_Key",
        "apikey",
        "ſecret",
        "secret",
        "=",
        ":",
        " ",
        '"',
        "é",
        "\n",
    ]
    fragments += [HEX[:8], HEX[:15], ACCESS[:17], "A", "abcdefghijk", "x"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=25)) for _ in range(1500)
    ]
    texts.append(f"{EDGE_CASE_TEXTS[-3]} password={HEX}")
    corpus_dir = write_corpus(
        tmp_path, documents=(document(n, text) for n, text in enumerate(texts))
    )
    findings = collect_sorted(secret_findings(spark, corpus_dir))
    for (_, *counts, digest, spans), text in zip(findings, texts, strict=True):
        expected_counts, expected_spans = reference_spans(text or "")
        assert (counts, digest) == (
            expected_counts,
            sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert [
            span for span in spans.split(",") if span and "random" not in span
        ] == expected_spans
