"""Tests for abuse scoring rules and model training. All insults and threats here are synthetic."""

import random

import pytest

from parcelvault.llm import tables
from parcelvault.llm.abuse_lexicon import Lexicon
from parcelvault.llm.queries import toxicity_predictions
from parcelvault.llm.toxicity import (
    ToxicityModel,
    abuse_weight,
    toxicity_score,
    train_toxicity_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EXTENDED_EDGE_CASE_DOCUMENTS,
    apply_to_texts,
    document,
    create_corpus_df,
    generate_text,
)

WEIGHTS = {
    "What a lovely day for you": 0,
    "That was stupid": 1,
    "You are an IDIOT": 3,
    "Idiots, all of you": 3,
    "You idiot, you": 3,
    "You stupid idiot": 6,
    "You’re not an idiot": 3 * 0.05,
    "Not clever but stupid": 1,
    "Not today. Idiot": 1,
    "Not one of those five is stupid": 1,
    "They said you are an idiot": 3 * 0.1,
    "I said you are an idiot": 3,
    "They said hello but you are an idiot": 3,
    "Kill the process": 0,
    "I will kill you": 1.5 * 3,
    "I will never hurt you": 1.5 * 3 * 0.05,
    "The witness said: I will not kill you": 1.5 * 3 * 0.05 * 0.1,
    "A skilled clownfish": 0,
    "You grumblefoot": 3 * 0.5,
    "A zib, not a zibble": 0.8,
}


def test_abuse_weight_depends_on_clause_context(spark):
    lexicon = Lexicon({"grumble": 0.5, "zib ": 0.8})
    actual = apply_to_texts(
        spark, lambda text: abuse_weight(text, lexicon), list(WEIGHTS)
    )
    assert dict(zip(WEIGHTS, actual)) == pytest.approx(WEIGHTS)


def test_model_without_labels_flags_english_abuse_but_not_edge_case_texts(spark):
    labels_df = create_corpus_df(spark, [(1, None, None), (None, 1, 1)], "labels")
    model = train_toxicity_model(
        create_corpus_df(spark, EXTENDED_EDGE_CASE_DOCUMENTS), labels_df
    )
    assert model == ToxicityModel()
    abusive_texts = [
        "You are an idiot",
        f"{EDGE_CASE_TEXTS[-3]} I will kill you, you stupid idiot",
    ]
    texts = [*EDGE_CASE_TEXTS, "You are not an idiot", *abusive_texts]
    scores = apply_to_texts(spark, lambda text: toxicity_score(text, model), texts)
    assert scores[:2] == [0, 0]
    assert [text for text, score in zip(texts, scores) if score >= 0.3] == abusive_texts


def test_learns_toxic_stems_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(0)

    def generate_insults():
        return " ".join(f"zorb{rng.choice('bcdfghjk')}" for _ in range(6))

    toxic_texts = [f"{generate_text(n)} {generate_insults()}" for n in range(30)]
    toxic_texts += [
        f"harmless {generate_text('copied')} zorbb zorbc zorbd {n}" for n in range(30)
    ]
    texts = toxic_texts + [generate_text(n) for n in range(100, 500)]
    docs_df = create_corpus_df(
        spark, (document(n, text) for n, text in enumerate(texts))
    )
    labels_df = create_corpus_df(
        spark,
        ((n, None, int(n < len(toxic_texts))) for n in range(len(texts))),
        "labels",
    )
    model = train_toxicity_model(docs_df, labels_df)
    assert set(model.lexicon.learned) == {"zorb"}
    unseen_texts = [
        f"{generate_text('new')} zorbx zorby zorbz",
        f"harmless {generate_text('copied')}",
    ]
    scores = apply_to_texts(
        spark, lambda text: toxicity_score(text, model), unseen_texts
    )
    assert [score >= 0.3 for score in scores] == [True, False]


def test_held_out_specificity_and_recall_meet_thresholds(spark, delivered):
    predictions_df = toxicity_predictions(spark, delivered).join(
        tables.read_labels(spark, delivered), "doc_id"
    )
    held_out_pdf = predictions_df.where("held_out").toPandas()
    specificity, recall = (
        (held_out_pdf.predicted == held_out_pdf.toxic)
        .groupby(held_out_pdf.toxic)
        .mean()
    )
    assert specificity >= 0.95 and recall >= 0.75
