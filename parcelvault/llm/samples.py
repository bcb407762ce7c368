"""Deterministic, size-bounded sampling of labelled documents for training classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelvault.llm.columns import sanitise_text


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    """Sample labelled documents as ``example`` (numbered from 1), full ``text`` and ``label``.

    Takes the first ``max_examples`` documents in a deterministic pseudo-random order, up to a total
    text size of ``max_bytes``. Null ids and null labels are ignored. If an id has several labels,
    the maximum is used. Sampling shuffles only ids, never the full corpus text.
    """
    labels_by_id = labels.dropna(subset=["doc_id", label_col]).groupBy("doc_id")
    matched_labels = labels_by_id.agg(F.max(label_col).alias("label")).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", sanitise_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )

    # Duplicate ids can fan out in the join, so apply the limit again.
    order_cols = [F.xxhash64("doc_id"), "doc_id", "text"]
    window = Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    numbered = texts.withColumn("example", F.row_number().over(window))
    text_bytes = F.octet_length("text")
    candidates = numbered.where(
        (F.col("example") <= max_examples) & (text_bytes <= max_bytes)
    )
    cumulative = candidates.withColumn("bytes", F.sum(text_bytes).over(window))
    return cumulative.where(F.col("bytes") <= max_bytes).select(
        "example", "text", "label"
    )
