"""Toxicity scoring based on the weights that a finite-state grammar assigns to abusive clauses."""

from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.llm.abuse_lexicon import WORD_PATTERN, Lexicon, learn_lexicon
from parcelvault.llm.batches import map_texts
from parcelvault.llm.columns import sanitise_text
from parcelvault.llm.samples import sample_labelled_documents
from parcelvault.llm.transducers import build_abuse_grammar
from parcelvault.session import get_shuffle_partitions
from parcelvault.sources.scratch import Scratch

_CLAUSE_PATTERN = r"[^.!?;\n]+"
_PRIOR_STRENGTH = 0.5
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic ``coefficients`` for the intercept, log abuse weight and log length.

    The untrained default uses an English lexicon. One targeted insult is enough for it to score a
    short text as likely toxic.
    """

    lexicon: Lexicon = Lexicon()
    coefficients: tuple[float, ...] = (-2.5, 4.0, -0.4)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 64 * 2**20,
) -> ToxicityModel:
    """Learn an insult lexicon and calibrate scores from the ``toxic`` (0 or 1) column of ``labels``.

    Trains on a deduplicated sample of at most ``max_examples`` untruncated texts and ``max_bytes``
    bytes. Null labels are ignored. If no documents are labelled, the model remains untrained.
    """
    sample = sample_labelled_documents(docs, labels, "toxic", max_examples, max_bytes)
    deduplicated = sample.groupBy("text", "label").agg(
        F.min("example").alias("example")
    )
    repartitioned = deduplicated.repartition(
        get_shuffle_partitions(docs.sparkSession), "example"
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.pin(repartitioned).rows
        model = ToxicityModel(learn_lexicon(examples))
        rows = examples.select(
            "example", "label", *_build_features("text", model.lexicon)
        ).collect()
    training_data = np.array(sorted(rows), float).reshape(
        -1, 2 + len(model.coefficients)
    )
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            training_data[:, 2:], training_data[:, 1], model.coefficients
        ),
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the text is toxic, scoring it without truncation.

    A null or empty text scores 0. Only ``text`` is read, so duplicate rows get the same score, the
    names and nulls of other columns have no effect, and empty input produces no rows.
    """
    features = _build_features(text, model.lexicon)
    logit = sum(
        feature * coefficient
        for feature, coefficient in zip(features, model.coefficients)
    )
    return F.when(sanitise_text(text) == "", 0.0).otherwise(1 / (1 + F.exp(-logit)))


def abuse_weight(text: Column | str, lexicon: Lexicon = Lexicon()) -> Column:
    """Sum the grammar weights of all clauses in a text, returning 0 for null.

    Clauses without an insult or violence term have zero weight, so they are not parsed.
    """
    grammar = build_abuse_grammar()
    trigger_matcher = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for trigger in lexicon.triggers():
        trigger_matcher.add_word(trigger)
    trigger_matcher.make_automaton()

    def compute_weight(text: str) -> float:
        text = text.lower().replace("’", "'")
        if not any(trigger_matcher.iter(text)):
            return 0.0
        candidate_clauses = (
            clause
            for clause in regex.findall(_CLAUSE_PATTERN, text)
            if any(trigger_matcher.iter(clause))
        )
        tokenized_clauses = (
            regex.findall(WORD_PATTERN, clause) for clause in candidate_clauses
        )
        return sum(
            grammar.weigh(map(lexicon.classify, words)) for words in tokenized_clauses
        )

    return map_texts(
        text,
        lambda texts: pa.array(map(compute_weight, texts.to_pylist()), pa.float64()),
        "double",
    )


def _build_features(text: Column | str, lexicon: Lexicon) -> list[Column]:
    """Build the intercept, log abuse weight and log length features.

    Length only moderates detected abuse, since a short text alone is not evidence of toxicity.
    """
    weight = abuse_weight(text, lexicon)
    log_length = F.log1p(F.octet_length(sanitise_text(text)))
    return [F.lit(1.0), F.log1p(weight), F.least(weight, F.lit(1.0)) * log_length]


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, prior: tuple
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularised towards ``prior``."""
    coefficients = np.array(prior)
    for _ in range(_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = features.T @ (probabilities - targets) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        coefficients -= step / max(1, np.abs(features @ step).max(initial=0) / 2)
    return tuple(coefficients.tolist())
