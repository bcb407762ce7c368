"""Subword segmentation lattices and the forward-backward algorithm for a unigram model."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from parcelvault.llm.batches import flatten_to_bytes, find_run_bounds, wrap_texts

# End-of-text marker. A-Z is lowercased in words, so no word can collide with it.
END_TOKEN = "END"

# Sentinel piece ids: no matching piece (probability 0) and padding after a word (probability 1).
_NO_PIECE, _PADDING = -1, -2

# This byte never occurs in UTF-8, so no piece can extend from a word into its padding.
_PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class UnigramModel:
    """A unigram subword model: natural log probabilities (end token first) and a byte trie.

    ``branches`` holds 256 * node + byte for each trie edge. The edge at position i leads to node
    i + 1, and ``piece_at[i]`` is the id of the piece that ends at that node, if any.
    """

    log_probs: np.ndarray
    branches: pd.Index
    piece_at: np.ndarray

    @classmethod
    def of(cls, piece_weights: Mapping[bytes, float], end: float) -> UnigramModel:
        """Build a model by normalising the piece weights and the end token weight, ``end``."""
        edges: dict[int, int] = {}
        terminal_edges = []
        for piece in piece_weights:
            edge = -1
            for byte in piece:
                edge = edges.setdefault(256 * (edge + 1) + byte, len(edges))
            terminal_edges.append(edge)
        piece_at = np.full(len(edges), _NO_PIECE, np.int32)
        piece_at[terminal_edges] = 1 + np.arange(len(piece_weights))
        weights = np.array([end, *piece_weights.values()])
        return cls(np.log(weights / weights.sum()), pd.Index(list(edges)), piece_at)

    def adapted(self, counts: np.ndarray, prior_weight: float) -> UnigramModel:
        """Re-estimate from counts, with this model as a prior of ``prior_weight`` pseudo-counts."""
        weights = counts + prior_weight * np.exp(self.log_probs)
        return replace(self, log_probs=np.log(weights / weights.sum()))

    def log_marginals(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log probability, marginalised over all its segmentations."""
        marginals = np.full(len(tokens), self.log_probs[0])
        for token_indices, piece_ids in self._lattices(tokens):
            marginals[token_indices] = _forward(self._weights(piece_ids))[-1]
        return marginals

    def expected_counts(self, tokens: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations (E-step)."""
        totals = np.zeros(len(self.log_probs))
        totals[0] = counts[_is_end_token(tokens)].sum()
        for token_indices, piece_ids in self._lattices(tokens):
            weights = self._weights(piece_ids)
            log_alpha = _forward(weights)
            log_beta = _backward(weights)
            size, start, word = np.nonzero(piece_ids >= 0)
            log_prefix = log_alpha[start, word] + weights[size, start, word]
            posteriors = np.exp(
                log_prefix + log_beta[start + size + 1, word] - log_alpha[-1, word]
            )
            weighted_counts = posteriors * counts[token_indices][word]
            totals += np.bincount(
                piece_ids[size, start, word], weighted_counts, len(totals)
            )
        return totals

    def _weights(self, piece_ids: np.ndarray) -> np.ndarray:
        return np.append(self.log_probs, [0, -np.inf])[piece_ids]

    def _lattices(self, tokens: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length bucket, yield token indices and piece ids indexed by (size, start, word).

        Bucket boundaries grow by a factor of 1.2, so that long words are also batched together.
        """
        data, offsets = flatten_to_bytes(wrap_texts(tokens, before=" "))
        lengths = np.diff(offsets)
        buckets = np.ceil(np.emath.logn(1.2, lengths))
        word_indices = np.flatnonzero(~_is_end_token(tokens))
        word_indices = word_indices[np.argsort(buckets[word_indices], kind="stable")]
        for start, stop in find_run_bounds(buckets[word_indices]):
            token_indices = word_indices[start:stop]
            positions = np.arange(lengths[token_indices].max())[:, None]
            is_padding = positions >= lengths[token_indices]
            word_bytes = data.take(offsets[token_indices] + positions, mode="clip")
            piece_ids = self._pieces(np.where(is_padding, _PADDING_BYTE, word_bytes))
            piece_ids[0, is_padding] = _PADDING
            yield token_indices, piece_ids

    def _pieces(self, word_bytes: np.ndarray) -> np.ndarray:
        """Find matching pieces by traversing the trie from every position of every word at once."""
        word_count = word_bytes.shape[1]
        data = word_bytes.ravel()
        starts = np.arange(data.size)
        nodes = np.zeros(data.size, np.int64)
        matches_by_size = []
        while starts.size:
            cursors = starts + len(matches_by_size) * word_count
            edges = self.branches.get_indexer(256 * nodes + data[cursors])
            matches = np.full(data.size, _NO_PIECE, np.int32)
            matches[starts[edges >= 0]] = self.piece_at[edges[edges >= 0]]
            matches_by_size.append(matches.reshape(word_bytes.shape))
            is_active = (edges >= 0) & (cursors + word_count < data.size)
            starts = starts[is_active]
            nodes = edges[is_active] + 1
        return np.stack(matches_by_size)


def _is_end_token(tokens: pa.Array) -> np.ndarray:
    return pc.equal(tokens, END_TOKEN).to_numpy(zero_copy_only=False)


def _forward(weights: np.ndarray) -> np.ndarray:
    """Return forward log probabilities (all paths from the start), indexed by position and word."""
    max_piece_size, length, word_count = weights.shape
    log_alpha = np.zeros((length + 1, word_count))
    for end in range(1, length + 1):
        sizes = np.arange(min(max_piece_size, end))
        starts = end - 1 - sizes
        log_alpha[end] = np.logaddexp.reduce(log_alpha[starts] + weights[sizes, starts])
    return log_alpha


def _backward(weights: np.ndarray) -> np.ndarray:
    """Return backward log probabilities (all paths to the end), indexed by position and word."""
    max_piece_size, length, word_count = weights.shape
    log_beta = np.zeros((length + 1, word_count))
    for start in reversed(range(length)):
        log_suffixes = log_beta[start + 1 : start + 1 + max_piece_size]
        log_beta[start] = np.logaddexp.reduce(
            log_suffixes + weights[: len(log_suffixes), start]
        )
    return log_beta
