"""Fuzzy hashing with the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. A word is
hashed to the codewords that it and its 23 single-bit neighbours decode to, of which there are one
or six. Two words within Hamming distance 2 share a neighbour, and therefore a codeword.
"""

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12
MAX_NEARBY_CODEWORDS = 6

_CHECK_BITS = WORD_BITS - INDEX_BITS

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. Codewords are its multiples, indexed by their top bits.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial over GF(2)."""
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the top bits of its error patterns of weight <= 4, padded with -1."""
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    table = [[] for _ in range(1 << _CHECK_BITS)]
    for syndrome, error in zip(_compute_syndromes(errors).tolist(), errors.tolist()):
        table[syndrome].append(error >> _CHECK_BITS)
    return np.array(
        [row + [-1] * (MAX_NEARBY_CODEWORDS - len(row)) for row in table], np.int16
    )


_CORRECTIONS = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and codeword indices of all pairs within Hamming distance 4."""
    corrections = _CORRECTIONS[_compute_syndromes(words)]
    word_indices, _ = np.nonzero(corrections >= 0)
    return (
        word_indices,
        words[word_indices] >> _CHECK_BITS ^ corrections[corrections >= 0],
    )
