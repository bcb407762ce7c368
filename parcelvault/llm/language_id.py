"""Language identification using prediction by partial matching (PPM).

Each language has a byte context tree, and a text is assigned the language with the shortest code
length (Teahan, "Text classification and segmentation using minimum cross-entropy", 2000).

The trees are stored as a table of n-gram counts. A small table is broadcast, so no text is
shuffled. A large one stays distributed: a text's code length is the sum over its n-grams, so each
distinct n-gram is scored once, co-partitioned with the tree nodes it needs, and the scores are
joined back to the texts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import record, union_all
from parcelvault.llm.batches import map_texts, slice_batches
from parcelvault.llm.columns import bind_once, sanitise_text
from parcelvault.llm.context_trees import LanguageModels, iter_byte_ngrams
from parcelvault.llm.ranking import top_k_by_weight
from parcelvault.operators.joins import lookup
from parcelvault.sources.scratch import Scratch, WriteResult, pin

UNDETERMINED = "und"

_MAX_ORDER = 6
_COUNT_SLICE_BYTES = 8 * 2**20
_GRAMS_PER_SHARD = 2**13


def identify_languages(
    docs: DataFrame,
    training: DataFrame,
    max_order: int = 3,
    broadcast_nodes: int = 2_000_000,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``predict_language`` fields, using unpruned trees.

    One tree per ``lang`` is trained on every byte of ``text`` in ``training``. Training rows with a
    null language or a null or empty text are ignored, and duplicate rows count each time. At most
    ``broadcast_nodes`` counts or code lengths are broadcast and the rest are joined; this limit
    does not affect the results.

    Ties and null, letterless or long texts are handled as in ``predict_language``. Rows with null
    or duplicate ids each get a result, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select("doc_id", sanitise_text().alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        nodes = _build_tree_nodes(training, max_order, scratch)
        if nodes.count <= broadcast_nodes:
            prediction = predict_language(
                "text", _collect_models(nodes.rows, max_order)
            )
            return texts.select("doc_id", prediction.alias("found")).select(
                "doc_id", "found.*"
            )

        languages = sorted(
            lang for (lang,) in nodes.rows.select("lang").distinct().collect()
        )
        ngrams = scratch.pin(
            _count_ngrams(texts.withColumn("lang", F.lit(UNDETERMINED)), max_order)
        )
        ngram_bits = scratch.pin(
            _compute_ngram_bits(ngrams, nodes.rows, languages, max_order)
        ).rows
        top_ngrams = top_k_by_weight(
            ngram_bits, F.col("count"), ["gram"], broadcast_nodes // len(languages)
        )
        common_ngrams = scratch.pin(top_ngrams).rows.toArrow()
        partial_sums = _sum_common_ngrams(
            texts, common_ngrams, len(languages), max_order
        )
        # Materialise a surrogate key so it is stable; doc_id may be null or duplicated.
        partial_sums = scratch.pin(
            partial_sums.withColumn("row", F.monotonically_increasing_id())
        ).rows
        prediction = _build_prediction(F.col("bits"), F.col("size"), languages).alias(
            "found"
        )
        totals = _add_rare_ngrams(partial_sums, ngram_bits, len(languages))
        return pin(totals.select("doc_id", prediction).select("doc_id", "found.*"))


def train_language_models(
    docs: DataFrame, max_order: int = 3, max_nodes: int = 2_000_000
) -> LanguageModels:
    """Train the ``identify_languages`` trees as a portable model for streams and column filters.

    The model has at most ``max_nodes`` nodes. Above that limit, the n-grams with the lowest
    relative frequency in their language are pruned, and their bytes are encoded through an escape.
    """
    with Scratch(docs.sparkSession) as scratch:
        nodes = _build_tree_nodes(docs, max_order, scratch).rows
        byte_counts = (
            nodes.where(F.col("order") == 0)
            .groupBy("lang")
            .agg(F.sum("count").alias("bytes"))
        )
        frequency = F.col("count") / F.col("bytes")
        # Break ties in favour of shorter n-grams, so every retained n-gram keeps its suffixes.
        top_nodes = top_k_by_weight(
            lookup(nodes, byte_counts, "lang"),
            frequency,
            ["order", "gram", "lang"],
            max_nodes,
        )
        return _collect_models(scratch.pin(top_nodes.drop("bytes")).rows, max_order)


def predict_language(text: Column | str, models: LanguageModels) -> Column:
    """Return a struct of ``lang_pred``, its posterior ``score`` and ``bits_per_byte``.

    The result is ``und`` with score 0 and null bits if the text is null or has no letters, or if
    the model has no languages. Ties go to the first language in code point order. Long texts are
    not truncated. Only ``text`` is read, so duplicate rows get the same prediction, the names and
    nulls of other columns have no effect, and empty input returns no rows.
    """
    bits = map_texts(
        text, lambda texts: _to_list_array(models.code_lengths(texts)), "array<double>"
    )
    return _build_prediction(
        bits, _size_if_has_letter(sanitise_text(text)), list(models.trees)
    )


def _build_prediction(bits: Column, size: Column, languages: list[str]) -> Column:
    """Build the prediction from per-language code lengths and byte size (null if no letters)."""

    def select_best_language(code_lengths: Column) -> Column:
        min_bits = F.array_min(code_lengths)
        normaliser = F.aggregate(
            code_lengths, F.lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)
        )
        lang_array = F.lit(languages).cast("array<string>")
        best_lang = F.get(
            lang_array, F.array_position(code_lengths, min_bits).cast("int") - 1
        )
        return record(
            lang_pred=best_lang, score=1 / normaliser, bits_per_byte=min_bits / size
        )

    undetermined = record(
        lang_pred=F.lit(UNDETERMINED), score=F.lit(0.0), bits_per_byte=F.lit(None)
    )
    return F.when(
        size.isNotNull() & bool(languages), bind_once(bits, select_best_language)
    ).otherwise(undetermined)


def _size_if_has_letter(text: Column) -> Column:
    return F.when(text.rlike(r"\p{L}"), F.octet_length(text))


def _count_ngrams(texts: DataFrame, max_order: int) -> DataFrame:
    """Count the highest-order n-grams, grouped by ``lang`` and ``gram``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _COUNT_SLICE_BYTES):
            for lang in batch["lang"].unique():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for ngrams, _ in iter_byte_ngrams(lang_texts, max_order):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    langs = pa.repeat(lang, len(unique_ngrams))
                    yield pa.record_batch(
                        {"lang": langs, "gram": unique_ngrams, "count": counts}
                    )

    partial_counts = texts.select("lang", "text").mapInArrow(
        count_batches, "lang string, gram long, count long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _build_tree_nodes(docs: DataFrame, max_order: int, scratch: Scratch) -> WriteResult:
    """Build the tree nodes by rolling up each language's n-gram counts to every ``order``."""
    if not 0 <= max_order <= _MAX_ORDER:
        raise ValueError(f"max_order must be between 0 and {_MAX_ORDER}")
    labelled = docs.where(F.col("lang").isNotNull()).select(
        "lang", sanitise_text().alias("text")
    )
    suffixes = _explode_suffixes(_count_ngrams(labelled, max_order), max_order)
    return scratch.pin(
        suffixes.groupBy("lang", "order", "gram").agg(F.sum("count").alias("count"))
    )


def _explode_suffixes(ngrams: DataFrame, max_order: int) -> DataFrame:
    """Explode to one row per ``order``, truncating the context of ``gram`` to that length."""
    orders = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max_order)))
    sentinel = F.expr("shiftleft(1L, int(8 * (`order` + 1)))")
    return ngrams.withColumn("order", orders).withColumn(
        "gram", sentinel + F.col("gram") % sentinel
    )


def _collect_models(nodes: DataFrame, max_order: int) -> LanguageModels:
    node_table = nodes.toArrow()
    return LanguageModels.of(
        node_table, node_table["lang"].unique().to_pylist(), max_order
    )


def _compute_ngram_bits(
    ngrams: WriteResult, nodes: DataFrame, languages: list[str], max_order: int
) -> DataFrame:
    """Return each ``gram``, its ``count`` and the ``bits`` to encode its last byte per language.

    N-grams are hash-partitioned into shards by context. Each shard receives the tree nodes of its
    contexts and their suffixes. A context has at most 256 nodes per language, however frequent.
    """

    def score_shard(shard_ngrams: pa.Table, shard_nodes: pa.Table) -> pa.Table:
        trees = LanguageModels.of(shard_nodes, languages, max_order).trees.values()
        bits = [
            tree.code_lengths(shard_ngrams["gram"].to_numpy(), max_order)
            for tree in trees
        ]
        return shard_ngrams.select(["gram", "count"]).append_column(
            "bits", _to_list_array(np.transpose(bits))
        )

    context = F.shiftright("gram", 8).alias("context")
    shard = F.pmod(
        F.xxhash64(context), F.lit(math.ceil(ngrams.count / _GRAMS_PER_SHARD) or 1)
    )
    sharded = ngrams.rows.select(shard.alias("shard"), "gram", "count")
    shard_contexts = (
        _explode_suffixes(sharded, max_order)
        .select(F.col("shard").alias("reader"), context)
        .distinct()
    )
    required_nodes = shard_contexts.join(nodes.select("*", context), "context")
    cogrouped = sharded.groupBy("shard").cogroup(required_nodes.groupBy("reader"))
    return cogrouped.applyInArrow(
        score_shard, "gram long, count long, bits array<double>"
    )


def _sum_common_ngrams(
    texts: DataFrame, common_ngrams: pa.Table, num_languages: int, max_order: int
) -> DataFrame:
    """Return each text's ``size``, summed ``bits`` of common n-grams and unscored ``rare`` ones."""
    common_keys = common_ngrams["gram"].to_numpy()
    common_bits = pc.list_flatten(common_ngrams["bits"]).to_numpy()

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(common_keys)
        bits_table = np.append(common_bits, np.zeros(num_languages)).reshape(
            -1, num_languages
        )
        for batch in slice_batches(batches, "text"):
            bits = np.zeros((len(batch), num_languages))
            rare_chunks = [np.empty((2, 0), np.int64)]
            for ngrams, text_indices in iter_byte_ngrams(batch["text"], max_order):
                positions = index.get_indexer(ngrams)
                bits += np.transpose(
                    [
                        np.bincount(text_indices, lang_bits[positions], len(batch))
                        for lang_bits in bits_table.T
                    ]
                )
                rare_chunks.append(
                    np.stack([ngrams[positions < 0], text_indices[positions < 0]])
                )
            ngrams, text_indices = np.hstack(rare_chunks)
            offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
            columns = {
                "bits": _to_list_array(bits),
                "rare": pa.ListArray.from_arrays(offsets, ngrams),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "size": batch["size"], **columns}
            )

    texts_with_size = texts.withColumn("size", _size_if_has_letter(F.col("text")))
    schema = f"{texts_with_size.drop('text').schema.toDDL()}, bits array<double>, rare array<long>"
    return texts_with_size.mapInArrow(sum_batches, schema)


def _add_rare_ngrams(
    partial_sums: DataFrame, ngram_bits: DataFrame, num_languages: int
) -> DataFrame:
    rare_bits = lookup(
        partial_sums.select("row", F.explode("rare").alias("gram")),
        ngram_bits,
        "gram",
        "inner",
    )
    combined = union_all([partial_sums.drop("rare"), rare_bits.select("row", "bits")])
    return combined.groupBy("row").agg(
        *(F.max(name).alias(name) for name in ("doc_id", "size")),
        F.array(
            *(F.sum(F.col("bits")[lang_index]) for lang_index in range(num_languages))
        ).alias("bits"),
    )


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        rows.shape[1] * np.arange(len(rows) + 1), rows.ravel()
    )
