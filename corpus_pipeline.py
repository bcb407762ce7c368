"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last preserve the input schema, including any extra columns. Every stage handles nulls
and duplicate rows, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.llm import queries, tables
from parcelvault.llm.byte_cnn import quality_score
from parcelvault.llm.mixing import apply_mix
from parcelvault.llm.secret_samples import generate_labelled_tokens
from parcelvault.llm.secret_scan import redact_secrets, train_secret_model
from parcelvault.llm.simhash import drop_near_duplicates
from parcelvault.sources.scratch import Scratch, temporary_pins


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts, using a classifier trained on the corpus labels."""
    score = quality_score("text", queries.train_quality_model(spark, sf_dir))
    return docs.where(score >= queries.QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and SimHash near duplicates, keeping the row with the lowest id per group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Other rows, including null texts, are unchanged."""
    redacted = redact_secrets(
        "text", train_secret_model(generate_labelled_tokens(docs))
    )
    n_chars = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row 0, 1 or 2 times per the training mix. Rows without words are dropped."""
    return apply_mix(docs, queries.plan_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and pack its segments into sequences. Null text yields only the EOS id."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by
    the next, so losing an executor recomputes at most the current stage. Each checkpoint is deleted
    as soon as the next one is written.
    """
    docs = tables.read_documents(spark, sf_dir)
    previous_scratch = Scratch(spark)
    for _, stage in STAGES:
        current_scratch = Scratch(spark)
        with previous_scratch, temporary_pins(spark):
            docs = current_scratch.pin(stage(spark, docs, sf_dir)).rows
        previous_scratch = current_scratch
    return docs
