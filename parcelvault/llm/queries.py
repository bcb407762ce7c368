"""Jobs that run each operator on a corpus directory with production settings.

Every job takes a Spark session and the data directory. Models are trained with one fold of the
documents excluded, and the results flag that fold as ``held_out`` for evaluation.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.llm import tables
from parcelvault.llm.byte_cnn import ByteCnn, quality_score, train_quality_classifier
from parcelvault.llm.embedding_dedup import link_embeddings
from parcelvault.llm.language_id import identify_languages
from parcelvault.llm.line_frequency import remove_frequent_lines
from parcelvault.llm.lm_scoring import read_vocabulary, score_documents
from parcelvault.llm.mixing import MixPlan, round_robin_weights, plan_mix
from parcelvault.llm.packing import pack_documents
from parcelvault.llm.secret_samples import generate_labelled_tokens
from parcelvault.llm.secret_scan import PATTERNS, find_secret_spans, train_secret_model
from parcelvault.llm.simhash import find_near_duplicate_groups
from parcelvault.llm.text_statistics import with_text_statistics
from parcelvault.llm.toxicity import toxicity_score, train_toxicity_model

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
COSINE_THRESHOLD = 0.93
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 1

# (held-out fold, number of folds) for each model.
_LIKELIHOOD_FOLD = (1, 5)
_QUALITY_FOLD = (1, 3)
_LANGUAGE_FOLD = (2, 4)
_TOXICITY_FOLD = (2, 4)


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics and length, repetition and boilerplate filter results."""
    doc_stats = remove_frequent_lines(
        with_text_statistics(tables.read_documents(spark, data_dir))
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return doc_stats.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        *("removed_lines", "removed_words"),
    )


def lattice_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the word-count and subword lattice models."""
    vocabulary = read_vocabulary(
        _get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    docs = tables.read_documents(spark, data_dir)
    return score_documents(docs, vocabulary, held_out=tables.in_fold(*_LIKELIHOOD_FOLD))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    return pack_with_checksums(
        tables.read_documents(spark, data_dir), tokenizer_dir
    ).drop("token_ids")


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    score = quality_score("text", train_quality_model(spark, data_dir))
    return _predict_fold(
        tables.read_documents(spark, data_dir), _QUALITY_FOLD, score, QUALITY_THRESHOLD
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return plan_training_mix(tables.read_documents(spark, data_dir)).report


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    docs = tables.read_documents(spark, data_dir)
    held_out = tables.in_fold(*_LANGUAGE_FOLD)
    predictions = identify_languages(docs, training=docs.where(~held_out))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label and its duplicate group."""
    return link_embeddings(tables.read_embeddings(spark, data_dir), COSINE_THRESHOLD)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    docs = tables.read_documents(spark, data_dir)
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with regex match counts and a digest."""
    docs = tables.read_documents(spark, data_dir)
    model = train_secret_model(generate_labelled_tokens(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return docs.select(
        "doc_id", find_secret_spans("text", model).alias("found")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    docs = tables.read_documents(spark, data_dir)
    labels = tables.read_labels(spark, data_dir).where(~tables.in_fold(*_TOXICITY_FOLD))
    score = toxicity_score("text", train_toxicity_model(docs, labels))
    return _predict_fold(docs, _TOXICITY_FOLD, score, TOXICITY_THRESHOLD)


def train_quality_model(spark: SparkSession, data_dir: str) -> ByteCnn:
    """Train the quality classifier on the labelled documents outside the held-out fold."""
    labels = tables.read_labels(spark, data_dir).where(~tables.in_fold(*_QUALITY_FOLD))
    return train_quality_classifier(tables.read_documents(spark, data_dir), labels)


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with round-robin weights 3, 1, 2, a 150% word budget and at most two epochs."""
    return plan_mix(docs, round_robin_weights(3, 1, 2), budget_share=1.5, max_epochs=2)


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and add a CRC32 checksum of each piece's token ids."""
    tokenizer_file = _get_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    return pack_documents(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    ).select(
        *("doc_id", "start", "length"),
        F.crc32("token_ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "token_ids"),
    )


def _predict_fold(
    docs: DataFrame, fold: tuple[int, int], score: Column, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", tables.in_fold(*fold).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))
