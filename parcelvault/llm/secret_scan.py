"""Detect and redact secrets using regex patterns, plus a likelihood ratio test for other tokens.

Two second-order character Markov models are trained on labelled tokens: one for random strings and
one for ordinary identifiers. A long token is flagged as a secret if it is much more likely under
the random-string model.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.llm.batches import map_texts

MODEL_KIND = "random"
REDACTED = "[REDACTED]"

# Secret kind -> (regex, minimum value length). The only capture group is the secret value.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]{16,})", 16),
}

_CANDIDATE_PATTERN = "([A-Za-z0-9+/_-]{16,})={0,2}"
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_SYMBOLS = 1 + len(_ALPHABET)

# Maps bytes to symbol ids. Bytes outside the alphabet, including start-of-token padding, map to 0.
_BYTE_TO_SYMBOL = bytes(1 + _ALPHABET.find(chr(byte)) for byte in range(256))

# Interpolation weight of the next lower-order estimate, regardless of the observed counts.
_LOWER_ORDER_WEIGHT = 0.3


class Span(NamedTuple):
    """A span of text, given as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretModel:
    """Character trigram model that distinguishes random strings from identifiers.

    ``evidence`` holds the log2 likelihood ratio of each trigram's last symbol given the first two.
    A token is flagged if it scores at least ``min_bits`` in total and ``min_bits_per_char`` on
    average.
    """

    evidence: np.ndarray
    min_bits: float = 20
    min_bits_per_char: float = 0.75

    def log_likelihood_ratio(self, token: str) -> float:
        """Return log2 of P(token | random string) / P(token | identifier)."""
        symbols = np.frombuffer(
            f"  {token}".encode().translate(_BYTE_TO_SYMBOL), np.uint8
        )
        return float(
            self.evidence[symbols[:-2], symbols[1:-1], symbols[2:]].sum(dtype=float)
        )

    def is_random(self, token: str) -> bool:
        """Return whether the token's log-likelihood ratio meets both thresholds."""
        threshold = max(self.min_bits, self.min_bits_per_char * len(token))
        return self.log_likelihood_ratio(token) >= threshold


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Train the model from the character trigram counts of ``token`` per ``is_secret`` class.

    Rows with a null token or label are ignored, and a class with no tokens gets a uniform model.
    The driver collects at most two counts per possible trigram, regardless of the sample size.
    """
    padded_token = F.concat(
        F.lit("  "), F.regexp_replace("token", "[^A-Za-z0-9+/_-]", " ")
    )
    trigrams = F.explode(
        F.regexp_extract_all(padded_token, F.lit("(?=(...))"), 1)
    ).alias("triple")
    labelled_trigrams = samples.dropna(subset="is_secret").select("is_secret", trigrams)
    counts = np.zeros((2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS))
    trigram_counts = labelled_trigrams.groupBy("is_secret", "triple").count().toArrow()
    symbols = (
        "".join(trigram_counts["triple"].to_pylist())
        .encode()
        .translate(_BYTE_TO_SYMBOL)
    )
    first, second, third = np.frombuffer(symbols, np.uint8).reshape(-1, 3).T
    classes = trigram_counts["is_secret"].to_numpy().astype(int)
    counts[classes, first, second, third] = trigram_counts["count"].to_numpy()
    identifier_probs, random_probs = map(_transition_probabilities, counts)
    return SecretModel(np.log2(random_probs / identifier_probs).astype(np.float32))


def find_secret_spans(text: Column | str, model: SecretModel) -> Column:
    """Return an array of all secret spans in the text, sorted by start offset.

    A regex span covers the full match, so an assignment's span starts at the key name. Spans of
    the same kind never overlap, and spans with the same start follow the order of ``PATTERNS``.
    Spans detected by the model have kind ``random`` and are never contained in a regex span.

    Texts may be any length, and a null or empty text returns an empty array. Only ``text`` is
    read, so duplicate rows get identical spans, the names and nulls of other columns have no
    effect, and an empty DataFrame stays empty.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    return map_texts(
        text,
        lambda texts: pa.array(list(_scan(texts, model)), pa.list_(span_type)),
        "array<struct<kind string, start long, end long>>",
    )


def redact_secrets(text: Column | str, model: SecretModel) -> Column:
    """Replace every secret value in the text with ``[REDACTED]``. Nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        # Return null for unchanged texts to avoid sending them back to the JVM.
        texts_with_spans = zip(texts, _scan(texts, model, values_only=True))
        redacted = [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(redacted, texts.type)

    return F.coalesce(map_texts(text, redact_batch, "string"), text)


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Interpolate orders 0, 1 and 2, smoothing rare contexts more towards the lower order."""
    probabilities = 1 / _NUM_SYMBOLS
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        smoothed = ngram_counts + _NUM_SYMBOLS * probabilities
        estimate = smoothed / smoothed.sum(axis=-1, keepdims=True)
        probabilities = (
            1 - _LOWER_ORDER_WEIGHT
        ) * estimate + _LOWER_ORDER_WEIGHT * probabilities
    return probabilities


def _scan(
    texts: pa.Array, model: SecretModel, values_only: bool = False
) -> Iterator[list[Span]]:
    """Yield each text's spans: full matches, or just the secret values if ``values_only`` is set.

    Arrow's faster regex engine prefilters the texts, so ``re`` only searches those with a match.
    """
    patterns = [pattern for pattern, _ in PATTERNS.values()] + [_CANDIDATE_PATTERN]
    has_match = {
        pattern: pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in patterns
    }

    def iter_matches(pattern: str, row: int) -> Iterator[re.Match]:
        if has_match[pattern][row]:
            yield from re.finditer(pattern, texts[row].as_py(), re.ASCII)

    for row in range(len(texts)):
        spans = [
            Span(kind, *match.span(1 if values_only else 0))
            for kind, (pattern, min_length) in PATTERNS.items()
            for match in iter_matches(pattern, row)
            if len(match[1]) >= min_length
        ]
        spans.sort(key=lambda span: span.start)
        starts = [span.start for span in spans]
        max_ends = list(accumulate((span.end for span in spans), max, initial=0))
        spans += [
            Span(MODEL_KIND, *match.span())
            for match in iter_matches(_CANDIDATE_PATTERN, row)
            if max_ends[bisect_right(starts, match.start())] < match.end(1)
            and model.is_random(match[1])
        ]
        yield sorted(spans, key=lambda span: span.start)


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with the redaction marker, merging overlapping spans."""
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], REDACTED]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
