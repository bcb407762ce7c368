"""Helpers for processing Arrow text batches in slices to limit memory use per task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelvault.llm.columns import sanitise_text

SLICE_BYTES = 2**20


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of the texts. Nulls are passed as empty strings."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in _get_slice_bounds(texts, SLICE_BYTES):
                yield func(texts[start:end])

    return F.arrow_udf(map_slices, return_type)(sanitise_text(text))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``column`` holds at most ``max_bytes`` plus one value."""
    for batch in batches:
        for start, end in _get_slice_bounds(batch[column], max_bytes):
            yield batch[start:end]


def _get_slice_bounds(texts: pa.Array, max_bytes: int) -> Iterable[tuple[int, int]]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return find_run_bounds((np.cumsum(sizes) - sizes) // max_bytes)


def find_run_bounds(values: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)]) if len(values) else ()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def wrap_texts(texts: pa.Array, before: str = "", after: str = "") -> pa.Array:
    """Prepend ``before`` and append ``after`` to each text."""
    before, after, separator = (
        pa.scalar(part, texts.type) for part in (before, after, "")
    )
    return pc.binary_join_element_wise(before, texts, after, separator)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace into a flat array of words and each word's text index."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )
