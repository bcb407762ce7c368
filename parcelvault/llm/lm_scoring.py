"""Score documents by their marginal probability under a unigram subword model.

Subword pieces never cross word boundaries, so a document's lattice is a chain of word lattices and
its log probability is the sum of theirs. The forward algorithm therefore runs once per distinct
word rather than once per occurrence. See Kudo, "Subword regularization" (2018), for the model.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import union_all
from parcelvault.llm.batches import slice_batches, split_words, wrap_texts
from parcelvault.llm.columns import sanitise_text
from parcelvault.llm.lattice import END_TOKEN, UnigramModel
from parcelvault.llm.ranking import top_k_by_weight
from parcelvault.operators.joins import lookup
from parcelvault.session import get_shuffle_partitions
from parcelvault.sources.scratch import Scratch, pin

_TEXT_SLICE_BYTES = 4 * 2**20
_TOKEN_SLICE_BYTES = 2**17
_MAX_COMMON_TOKEN_BYTES = 32
_MEASURES = ("n_known", "base_score", "score")

# Vocabularies have no score for the end token, so initialise it to about one piece in a thousand.
_END_TOKEN_PROBABILITY = 1e-3


def read_vocabulary(model_file: str) -> UnigramModel:
    """Load the pieces and scores of a SentencePiece model. Executors do not need the file.

    Unigram scores are log probabilities and are used directly. BPE scores are merge ranks and are
    converted to probabilities with Zipf's law. Single bytes missing from the vocabulary get the
    minimum piece probability, so that every word can be segmented.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in piece_ids])
    if np.array_equal(scores, np.round(scores)):
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    else:
        weights = np.exp(scores)
    piece_weights = Counter({bytes([byte]): weights.min() for byte in range(256)})
    for i, weight in zip(piece_ids, weights):
        piece_weights[model.id_to_piece(i).replace("▁", " ").encode()] = weight
    return UnigramModel.of(
        piece_weights, end=_END_TOKEN_PROBABILITY * piece_weights.total()
    )


def score_documents(
    docs: DataFrame,
    vocabulary: UnigramModel,
    held_out: Column,
    em_iterations: int = 2,
    prior_weight: float = 10_000,
    common_tokens: int = 200_000,
) -> DataFrame:
    """Return one row of scores per row of ``docs``, which must have ``doc_id`` and ``text``.

    Each text is tokenized into words, with A-Z lowercased, followed by one end token. The training
    set is the rows where ``held_out`` is not true. The output has ``doc_id``, ``held_out`` and:

    * ``n_tokens``: number of tokens in the text;
    * ``n_known``: number of those tokens that occur in the training set;
    * ``train_tokens``: total number of tokens in the training set;
    * ``base_score``: log10 probability under whole-token counts with add-0.5 smoothing;
    * ``score``: log10 probability marginalised over all segmentations into vocabulary pieces.

    The set of pieces is fixed. Their probabilities are adapted to the full training set with
    ``em_iterations`` rounds of expectation maximisation (EM), using the vocabulary's probabilities
    as a prior worth ``prior_weight`` observed pieces. With 0 iterations they are used unchanged.

    Scores for the ``common_tokens`` most frequent short tokens are broadcast and the rest are
    joined. This keeps frequent words out of the shuffle and does not affect the results.

    A null or empty text is scored as just the end token. Texts and words are never truncated.
    Rows with null or duplicate ids are counted and scored independently. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = docs.select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        sanitise_text().alias("text"),
    )
    with Scratch(docs.sparkSession) as scratch:
        counts = scratch.pin(
            _count_tokens(texts),
            size=F.sum("trained"),
            kinds=F.count_if(F.col("trained") > 0),
        )
        train_tokens = counts.totals["size"] or 0
        vocab_size = counts.totals["kinds"]
        token_counts = counts.rows.repartition(
            get_shuffle_partitions(docs.sparkSession), "token"
        )
        model = vocabulary
        for _ in range(em_iterations):
            model = vocabulary.adapted(
                _expected_piece_counts(token_counts, model), prior_weight
            )

        token_scores = _with_lattice_score(token_counts, model).withColumns(
            {
                "n_known": (F.col("trained") > 0).cast("double"),
                "base_score": F.log10(
                    (F.col("trained") + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
                ),
            }
        )
        doc_scores = _sum_scores_per_text(
            texts, scratch.pin(token_scores).rows, common_tokens, scratch
        )
        return pin(
            doc_scores.select(
                "doc_id",
                "held_out",
                "n_tokens",
                F.col("n_known").cast("long"),
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                "base_score",
                "score",
            )
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, plus the token index and text index of each occurrence."""
    tokens, text_indices = split_words(
        wrap_texts(pc.ascii_lower(texts), after=f" {END_TOKEN}")
    )
    encoded = tokens.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), text_indices


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count each ``token`` across all texts (``seen``) and across training texts (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _TEXT_SLICE_BYTES):
            tokens, codes, text_indices = _tokenize(batch["text"])
            is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)[
                text_indices
            ]
            train_counts = np.bincount(codes[is_training], minlength=len(tokens))
            yield pa.record_batch(
                {"token": tokens, "seen": np.bincount(codes), "trained": train_counts}
            )

    partial_counts = texts.mapInArrow(
        count_partition, "token string, seen long, trained long"
    )
    return partial_counts.groupBy("token").agg(
        *(F.sum(name).alias(name) for name in ("seen", "trained"))
    )


def _expected_piece_counts(token_counts: DataFrame, model: UnigramModel) -> np.ndarray:
    """Compute the expected count of each piece in the training texts (the E-step of EM)."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(model.log_probs))
        for batch in slice_batches(batches, "token", _TOKEN_SLICE_BYTES):
            counts += model.expected_counts(batch["token"], batch["trained"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = token_counts.where(F.col("trained") > 0).mapInArrow(
        run_e_step, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.log_probs)
    )


def _with_lattice_score(token_counts: DataFrame, model: UnigramModel) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "token", _TOKEN_SLICE_BYTES):
            scores = model.log_marginals(batch["token"]) / math.log(10)
            yield batch.append_column("score", pa.array(scores))

    return token_counts.mapInArrow(
        score_partition, "token string, seen long, trained long, score double"
    )


def _sum_scores_per_text(
    texts: DataFrame, token_scores: DataFrame, common_tokens: int, scratch: Scratch
) -> DataFrame:
    """Sum token scores per text, using a map-side lookup for common tokens and a join for others."""
    short_tokens = token_scores.where(
        F.octet_length("token") <= _MAX_COMMON_TOKEN_BYTES
    )
    top_tokens = top_k_by_weight(short_tokens, F.col("seen"), ["token"], common_tokens)
    # Materialise before collecting so the per-partition top-k results are merged on an executor.
    common_scores = (
        scratch.pin(top_tokens.select("token", *_MEASURES))
        .rows.toArrow()
        .combine_chunks()
    )

    def sum_common_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        measures = {
            name: np.append(common_scores[name].to_numpy(), 0) for name in _MEASURES
        }
        for batch in slice_batches(batches, "text", _TEXT_SLICE_BYTES):
            tokens, codes, text_indices = _tokenize(batch["text"])
            common_indices = (
                pc.index_in(tokens, common_scores["token"])
                .fill_null(-1)
                .to_numpy()[codes]
            )
            rare_offsets = np.searchsorted(
                text_indices[common_indices < 0], np.arange(len(batch) + 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": np.bincount(text_indices),
                    **{
                        name: np.bincount(text_indices, values[common_indices])
                        for name, values in measures.items()
                    },
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, tokens.take(codes[common_indices < 0])
                    ),
                }
            )

    schema = (
        f"{texts.select('doc_id', 'held_out').schema.toDDL()}, n_tokens long, "
        "n_known double, base_score double, score double, rare array<string>"
    )
    partial_sums = texts.mapInArrow(sum_common_scores, schema)
    # Materialise the generated ids so they form a stable row key even if doc_id is not unique.
    partial_sums = scratch.pin(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    ).rows
    rare_scores = lookup(
        partial_sums.select("row", F.explode("rare").alias("token")),
        token_scores,
        "token",
        "inner",
    )
    all_scores = union_all(
        [partial_sums.drop("rare"), rare_scores.select("row", *_MEASURES)]
    )
    return all_scores.groupBy("row").agg(
        *(F.max(name).alias(name) for name in ("doc_id", "held_out", "n_tokens")),
        *(F.sum(name).alias(name) for name in _MEASURES),
    )
