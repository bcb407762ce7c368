"""A text quality classifier based on a small byte-level convolutional network.

Each text is split into chunks of 128 positions with 50% overlap. Convolution filters are applied to
the byte embeddings and max-pooled within each chunk. A hidden layer scores the chunk from the
pooled activations, so it can detect both features missing from repetitive text and features of bad
text. The logit of a text is the mean of its chunk logits, regardless of its length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from parcelvault.llm.batches import flatten_to_bytes, map_texts
from parcelvault.llm.samples import sample_labelled_documents

_EMBEDDING = 8
_WIDTH = 5
_FILTERS = 32
_HIDDEN = 32
_STRIDE = 64
_CHUNK_BYTES = 2 * _STRIDE
_CHUNKS_PER_BATCH = 128

# This byte never occurs in UTF-8, so it is safe to use as padding after the end of a text.
_PADDING_BYTE = 0xFF

_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 64, 4
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05
_LABEL_SMOOTHING = 0.03


class ByteCnn(NamedTuple):
    """The weights of the network."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def train_quality_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 8_000,
    max_bytes: int = 32 * 2**20,
    num_steps: int = 500,
    seed: int = 0,
) -> ByteCnn:
    """Train the network on the binary ``quality`` labels in ``labels_df``, keyed by ``doc_id``.

    Training uses a sample of at most ``max_examples`` full texts and ``max_bytes`` bytes. Null
    labels and empty texts are ignored. With no examples, the model scores any non-empty text 0.5.
    """
    sample_df = sample_labelled_documents(
        docs_df, labels_df, "quality", max_examples, max_bytes
    )
    examples = sample_df.where("text != ''").toArrow().sort_by("example")
    rng = np.random.default_rng(seed)
    model = _init_model(rng)
    if not examples.num_rows:
        return model
    data, offsets = flatten_to_bytes(examples["text"].combine_chunks())
    targets = examples["label"].to_numpy().clip(_LABEL_SMOOTHING, 1 - _LABEL_SMOOTHING)
    sizes = np.diff(offsets)
    chunk_counts = _count_chunks(sizes)
    optimiser = _Adam(model)
    for step in range(num_steps):
        # Estimate each text's mean logit from a few randomly sampled chunks.
        batch_ids = rng.integers(len(targets), size=_TEXTS_PER_STEP)
        text_ids = np.repeat(batch_ids, _CHUNKS_PER_TEXT)
        starts = _STRIDE * rng.integers(chunk_counts[text_ids])
        chunks = _gather_chunk_bytes(
            data, offsets[text_ids], sizes[text_ids], starts, _CHUNK_BYTES
        )
        lr = _LEARNING_RATE * (1 - step / num_steps)
        optimiser.step(_compute_gradients(model, chunks, targets[batch_ids]), lr)
    return model


def quality_score(text: Column | str, model: ByteCnn) -> Column:
    """Return the probability that the text is of good quality, scored without truncation.

    Null or empty text scores 0. No other column is read, so duplicate rows get the same score,
    other columns' names and nulls have no effect, and empty input gives empty output.
    """
    return map_texts(
        text, lambda texts: pa.array(_predict_probabilities(model, texts)), "double"
    )


def _predict_probabilities(model: ByteCnn, texts: pa.Array) -> np.ndarray:
    """Score texts, max-pooling each half chunk once and combining adjacent halves into chunks."""
    data, offsets = flatten_to_bytes(texts)
    sizes = np.diff(offsets)
    chunk_counts = _count_chunks(sizes)
    half_counts = np.where(sizes > 0, chunk_counts + 1, 0)
    text_ids = np.repeat(np.arange(len(sizes)), half_counts)
    starts = _STRIDE * (
        np.arange(len(text_ids)) - (np.cumsum(half_counts) - half_counts)[text_ids]
    )
    logit_sums = np.zeros(len(sizes))
    for batch_start in range(0, len(text_ids) - 1, _CHUNKS_PER_BATCH):
        batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH + 1)
        batch_ids = text_ids[batch]
        chunk_bytes = _gather_chunk_bytes(
            data, offsets[batch_ids], sizes[batch_ids], starts[batch], _STRIDE
        )
        pooled = (_embed_windows(model, chunk_bytes) @ model.filters).max(axis=0)
        is_same_text = batch_ids[:-1] == batch_ids[1:]
        *_, logits = _forward_head(
            model, np.maximum(pooled[:-1], pooled[1:])[is_same_text]
        )
        np.add.at(logit_sums, batch_ids[1:][is_same_text], logits)
    return np.where(sizes > 0, _sigmoid(logit_sums / chunk_counts), 0)


def _count_chunks(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(-(-sizes // _STRIDE) - 1, 1)


def _gather_chunk_bytes(
    data: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    starts: np.ndarray,
    num_positions: int,
) -> np.ndarray:
    """Gather the padded bytes the filters cover from each start, indexed by (position, chunk)."""
    indices = starts + np.arange(num_positions + _WIDTH - 1)[:, None]
    return np.where(
        indices < sizes, data.take(offsets + indices, mode="clip"), _PADDING_BYTE
    )


def _embed_windows(model: ByteCnn, chunk_bytes: np.ndarray) -> np.ndarray:
    """Concatenate the byte embeddings of each convolution window, indexed by (position, chunk)."""
    windows = sliding_window_view(chunk_bytes, _WIDTH, axis=0)
    return model.embedding.take(windows, axis=0).reshape(*windows.shape[:2], -1)


def _forward_head(
    model: ByteCnn, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the filter activations, hidden activations and logit of each chunk."""
    features = np.maximum(pooled + model.filter_bias, 0)
    hidden = np.maximum(features @ model.hidden + model.hidden_bias, 0)
    return features, hidden, hidden @ model.output + model.output_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _compute_gradients(
    model: ByteCnn, chunks: np.ndarray, targets: np.ndarray
) -> ByteCnn:
    """Backpropagate the mean cross-entropy. Expects equally many chunks per text, in text order."""
    conv_out = _embed_windows(model, chunks) @ model.filters
    features, hidden, logits = _forward_head(model, conv_out.max(axis=0))
    errors = _sigmoid(logits.reshape(len(targets), -1).mean(axis=1)) - targets

    d_logits = (np.repeat(errors, len(logits) // len(targets)) / len(logits)).astype(
        logits.dtype
    )
    d_hidden = np.outer(d_logits, model.output) * (hidden > 0)
    d_features = d_hidden @ model.hidden.T * (features > 0)

    # Max pooling routes the gradient only through each filter's argmax window.
    max_idx = conv_out.argmax(axis=0)
    chunk_idx = np.arange(len(logits))[:, None]
    max_windows = sliding_window_view(chunks, _WIDTH, axis=0)[
        max_idx, chunk_idx
    ].astype(np.int64)
    flat_idx = (max_windows * _WIDTH + np.arange(_WIDTH)) * _FILTERS + np.arange(
        _FILTERS
    )[:, None]
    byte_grads = np.bincount(
        flat_idx.ravel(), np.repeat(d_features, _WIDTH), 256 * _WIDTH * _FILTERS
    )
    byte_grads = byte_grads.reshape(256, _WIDTH, _FILTERS)
    filters = model.filters.reshape(_WIDTH, _EMBEDDING, _FILTERS)
    return ByteCnn(
        embedding=np.einsum("bwf,wef->be", byte_grads, filters),
        filters=np.einsum("bwf,be->wef", byte_grads, model.embedding).reshape(
            model.filters.shape
        ),
        filter_bias=d_features.sum(axis=0),
        hidden=features.T @ d_hidden,
        hidden_bias=d_hidden.sum(axis=0),
        output=d_logits @ hidden,
        output_bias=d_logits.sum(keepdims=True),
    )


def _init_model(rng: np.random.Generator) -> ByteCnn:
    def sample_normal(num_rows: int, num_cols: int, std: float) -> np.ndarray:
        return rng.normal(0, std, (num_rows, num_cols)).astype(np.float32)

    return ByteCnn(
        embedding=sample_normal(256, _EMBEDDING, 0.5),
        filters=sample_normal(
            _WIDTH * _EMBEDDING, _FILTERS, (_WIDTH * _EMBEDDING) ** -0.5
        ),
        filter_bias=np.full(_FILTERS, -0.5, np.float32),
        hidden=sample_normal(_FILTERS, _HIDDEN, _FILTERS**-0.5),
        hidden_bias=np.zeros(_HIDDEN, np.float32),
        output=np.zeros(_HIDDEN, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


class _Adam:
    """Adam optimiser with decoupled weight decay (AdamW). Updates the weights in place."""

    def __init__(self, model: ByteCnn):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in model
        ]
        self._steps = 0

    def step(self, gradients: ByteCnn, lr: float) -> None:
        self._steps += 1
        for (weights, exp_avg, exp_avg_sq), gradient in zip(self._state, gradients):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-8
            weights -= lr * (
                exp_avg / (1 - 0.9**self._steps) / denom + _WEIGHT_DECAY * weights
            )
