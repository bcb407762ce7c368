"""Byte-level context trees and code length computation for PPM (method C with exclusion).

Each byte is encoded in the longest context in which it was observed, after an escape from every
longer context. The model is static: counts are not updated while a text is encoded.

A byte n-gram is packed into one integer: a leading sentinel 1 followed by the bytes, with the most
recent byte lowest. The empty context is therefore 1, and ``gram >> 8`` is the context of an
n-gram's last byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from parcelvault.llm.batches import flatten_to_bytes, wrap_texts

_GRAMS_AT_ONCE = 2**20


@dataclass(frozen=True)
class ContextTree:
    """Static PPM statistics for one language. Each array ends in a sentinel 0 for unseen keys.

    For each context, ``total`` is its total count and ``kinds`` is the number of distinct next
    bytes, which is also its escape count. ``excluded`` is the count of those bytes in the next
    shorter context, where they are excluded after an escape.
    """

    grams: pd.Index
    counts: np.ndarray
    contexts: pd.Index
    total: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, orders: np.ndarray, counts: np.ndarray
    ) -> ContextTree:
        """Build a tree from n-gram counts of all orders. Every suffix must also be present."""
        ngram_index, counts = pd.Index(ngrams), np.append(counts, 0)
        context_ids, contexts = pd.factorize(ngrams >> 8)
        suffix_counts = counts[ngram_index.get_indexer(_gram_suffix(ngrams, orders))]
        total, num_distinct, excluded = (
            np.bincount(context_ids, weights, len(contexts) + 1)
            for weights in (counts[:-1], None, suffix_counts)
        )
        return cls(
            ngram_index, counts, pd.Index(contexts), total, num_distinct, excluded
        )

    def code_lengths(self, ngrams: np.ndarray, max_order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probability = np.ones(len(ngrams))
        pending, excluded = np.arange(len(ngrams)), 0
        for order in range(max_order, -1, -1):
            suffixes = _gram_suffix(ngrams[pending], order + 1)
            context = self.contexts.get_indexer(suffixes >> 8)
            count = self.counts[self.grams.get_indexer(suffixes)]
            escape_count = self.kinds[context]
            denominator = self.total[context] - excluded + escape_count
            # Escaping from an unseen context costs nothing: clipping gives probability 1 / 1.
            probability[pending] *= np.where(count, count, escape_count).clip(
                1
            ) / denominator.clip(1)
            pending = pending[count == 0]
            excluded = self.excluded[context[count == 0]]
        num_seen_bytes = self.kinds[self.contexts.get_indexer([1])[0]]
        probability[pending] /= 256 - num_seen_bytes
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, sorted by language, and the maximum context length."""

    trees: dict[str, ContextTree]
    max_order: int

    @classmethod
    def of(
        cls, nodes: pa.Table, languages: Iterable[str], max_order: int
    ) -> LanguageModels:
        """Build the models from a table of ``lang``, ``gram``, ``order`` and ``count``."""
        trees = {}
        for lang in sorted(languages):
            lang_nodes = nodes.filter(pc.equal(nodes["lang"], lang)).select(
                ["gram", "order", "count"]
            )
            trees[lang] = ContextTree.of(
                *(column.to_numpy() for column in lang_nodes.columns)
            )
        return cls(trees, max_order)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits, indexed by text and language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, text_indices in iter_byte_ngrams(texts, self.max_order):
            inverse, unique_ngrams = pd.factorize(ngrams)
            text_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
            for lang_index, tree in enumerate(self.trees.values()):
                byte_bits = tree.code_lengths(unique_ngrams, self.max_order)[inverse]
                bits[text_indices[text_starts], lang_index] += np.add.reduceat(
                    byte_bits, text_starts
                )
        return bits


def _gram_suffix(ngrams: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    sentinel = np.int64(1) << 8 * size
    return sentinel | ngrams & (sentinel - 1)


def iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte and the index of its text, in chunks of bounded size.

    Each text is left-padded with spaces to provide its initial context.
    """
    data, offsets = flatten_to_bytes(wrap_texts(texts, before=" " * order))
    is_text = np.ones(len(data), bool)
    is_text[offsets[:-1, None] + np.arange(order)] = False
    for start in range(order, len(data), _GRAMS_AT_ONCE):
        end = min(start + _GRAMS_AT_ONCE, len(data))
        ngrams = np.ones(end - start, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= data[start - lag : end - lag]
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(offsets.clip(start, end))
        )
        yield ngrams[is_text[start:end]], text_indices[is_text[start:end]]
