"""Fuzzy string matching by edit distance, without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import union_all
from parcelvault.operators.joins import explode_pairs, chunk_members_by_key, lookup
from parcelvault.session import get_shuffle_partitions
from parcelvault.sources.scratch import Scratch, pin

# For blocks up to this size, pairwise comparison is cheaper than building a deletion index.
_SMALL_BLOCK_SIZE = 16


def _generate_deletion_variants(texts: DataFrame, max_deletions: int) -> DataFrame:
    """Return one row per variant (``form``) of a text with up to ``max_deletions`` deletions.

    Code points are deleted from right to left, and only the rightmost of equal neighbours is
    deleted, to avoid duplicate variants. Position 0 is a sentinel for no further deletions.
    """
    variant = F.col("form")
    position = F.col("position")
    is_done = position == 0
    differs_from_next = F.substring(variant, position, 1) != F.substring(
        variant, position + 1, 1
    )
    next_positions = F.sequence(F.lit(0), F.greatest(position - 1, F.lit(0)))
    next_variant = F.when(is_done, variant).otherwise(
        F.overlay(variant, F.lit(""), position, 1)
    )

    variants = texts.withColumns(
        {"form": F.col("text"), "position": F.length("text") + 1}
    )
    for _ in range(max_deletions):
        variants = variants.withColumn("position", F.explode(next_positions))
        variants = variants.where(is_done | differs_from_next).withColumn(
            "form", next_variant
        )
    return variants


def find_similar_pairs(
    df: DataFrame, block_cols: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    """Find all pairs of distinct texts in the same block that are at most ``max_edits`` edits apart.

    Returns the blocking columns, ``text_a`` < ``text_b``, and the Levenshtein distance as ``edits``.

    Uses the symmetric delete algorithm: two texts within k edits become equal after at most k
    deletions from each. Joining on the hashes of those variants pairs only texts within 2k edits
    and spreads a large block across all tasks. No match is missed, and every candidate is verified.
    """
    distinct_texts = df.select(
        F.struct(*block_cols).alias("block"), F.col(text_col).alias("text")
    ).distinct()
    block_sizes = distinct_texts.groupBy("block").count().where(F.col("count") > 1)
    pairable_texts = lookup(distinct_texts, block_sizes, "block", "inner")
    with Scratch(df.sparkSession) as scratch:
        texts_with_ids = scratch.pin(
            pairable_texts.withColumn("id", F.monotonically_increasing_id())
        ).rows
        text_lookup = texts_with_ids.select("id", "block", "text")
        pairs = _generate_candidate_pairs(texts_with_ids, max_edits, scratch)
        pairs = lookup(pairs, text_lookup.toDF("a", "block", "first"), "a")
        pairs = lookup(pairs, text_lookup.toDF("b", "other_block", "second"), "b")
        scored_pairs = pairs.where(F.col("block") == F.col("other_block")).select(
            "block.*",
            F.least("first", "second").alias("text_a"),
            F.greatest("first", "second").alias("text_b"),
            F.levenshtein("first", "second", max_edits).alias("edits"),
        )
        return pin(scored_pairs.where(F.col("edits") > 0))


def _generate_candidate_pairs(
    texts: DataFrame, max_edits: int, scratch: Scratch
) -> DataFrame:
    """Return id pairs ``a`` < ``b`` of texts that share a small block or a deletion variant."""
    is_small_block = F.col("count") <= _SMALL_BLOCK_SIZE
    large_block_texts = texts.where(~is_small_block).repartition(
        get_shuffle_partitions(texts.sparkSession), "id"
    )
    variants = union_all(
        [
            texts.where(is_small_block),
            _generate_deletion_variants(large_block_texts, max_edits),
        ]
    )
    index = scratch.pin(
        variants.select(F.xxhash64("block", "form").alias("signature"), "id")
    ).rows
    chunks = scratch.pin(
        chunk_members_by_key(index, "signature", "id", min_members=2)
    ).rows
    chunk_pairs = chunks.toDF("signature", "a").join(
        chunks.toDF("signature", "b"), "signature"
    )
    return (
        explode_pairs(chunk_pairs.select("a", "b"), ["a", "b"])
        .where("a < b")
        .distinct()
    )
