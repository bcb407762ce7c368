"""Near-duplicate text detection using SimHash, with Golay-code fuzzy hashing for candidate pairs.

Each fingerprint is split into three segments in cyclic order. If two fingerprints differ in at most
four bits, some segment differs in at most two bits while the next differs in at most one. The first
segment then decodes to a common Golay codeword, and one half of the second matches exactly. The
bucket key combines that codeword and half (about 23 bits), so every near-duplicate pair shares a
bucket, compared with about one in 40,000 unrelated pairs.

Identical fingerprints are deduplicated first. Each task verifies the candidate pairs in its buckets
and emits a spanning forest. Skewed buckets are split into tiles.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import record, top_n_per_key
from parcelvault.llm import golay
from parcelvault.llm.batches import flatten_to_bytes, map_texts, split_words, wrap_texts
from parcelvault.llm.clusters import SpanningForest, with_component_min
from parcelvault.llm.columns import to_keyed_rows, sanitise_text
from parcelvault.operators.joins import lookup
from parcelvault.sources.scratch import Scratch, pin

MAX_DISTANCE = 4

_HASH_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)

# The (bit offset, width) of each segment, and the width of a segment's lower half.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_HALF_BITS = 11


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting
    duplicates. Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null texts and texts without words have a fingerprint of zero.
    """
    return map_texts(
        text,
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)),
        "long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and is null only if all
    of its ids are null. Null texts and texts without words are duplicates of each other. Long texts
    are hashed without truncation. Duplicate input rows each produce an output row. Only ``doc_id``
    and ``text`` are read, and empty input returns no rows.
    """
    with Scratch(docs.sparkSession) as scratch:
        groups = _assign_groups(docs, shingle_words, max_distance, tile_rows, scratch)
        assignments = groups.select("member.doc_id", "node", "least.doc_id")
        return pin(assignments.toDF("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = 2048,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicate_groups`` group.

    The row with the lowest ``doc_id`` is kept, with nulls last. Ties are broken by hash, and exact
    duplicates are reduced to one row. Additional columns may have any name.
    """
    with Scratch(docs.sparkSession) as scratch:
        groups = _assign_groups(docs, shingle_words, max_distance, tile_rows, scratch)
        canonical_keys = pin(
            groups.select(F.col("least").cast("string").alias("key")).distinct()
        )
    # An inner join on a plain column lets the deduplication below avoid a second shuffle.
    canonical_rows = to_keyed_rows(docs, _member_key().cast("string")).join(
        canonical_keys, "key"
    )
    non_text_fields = F.col("row").dropFields("text").cast("string")
    return top_n_per_key(
        canonical_rows, ["key"], [F.xxhash64(non_text_fields)], 1, "position"
    ).select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int, scratch: Scratch
) -> DataFrame:
    """Build edges (``a``, ``b``) between the distinct ``node`` values that are near-duplicates.

    The edges yield the same connected components as the full set of near-duplicate pairs. Pairwise
    comparison is limited to tiles of at most about twice ``tile_rows`` fingerprints.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Three Golay segments cover distances from 0 to {MAX_DISTANCE}"
        )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            for indices, buckets in _iter_buckets(nodes):
                yield pa.record_batch({"bucket": buckets, "node": nodes[indices]})

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, nodes in _rebatch_by_tile(batches):
            yield _find_near_edges(tiles, nodes, max_distance)

    bucketed = fingerprints.select("node").mapInArrow(
        assign_buckets, "bucket long, node long"
    )
    part_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("parts")
    )
    skewed_buckets = scratch.pin(part_counts.where(F.col("parts") > 1)).rows

    # A skewed bucket has one tile per pair of parts. Replicate each node to every tile of its part.
    node_part = F.pmod(F.xxhash64("node"), F.col("parts"))
    tile_ids = F.transform(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), node_part),
        lambda other_part: F.xxhash64(
            "bucket", F.least(node_part, other_part), F.greatest(node_part, other_part)
        ),
    )
    tiles = lookup(bucketed, skewed_buckets, "bucket").select(
        "bucket",
        "node",
        F.explode_outer(F.when(F.col("parts") > 1, tile_ids)).alias("tile"),
    )
    partitioned = tiles.select(
        F.coalesce("tile", "bucket").alias("tile"), "node"
    ).repartition("tile")
    return partitioned.sortWithinPartitions("tile", "node").mapInArrow(
        verify_candidates, "a long, b long"
    )


def _member_key() -> Column:
    """Return a struct key that identifies a document and sorts by ``doc_id``, nulls last."""
    doc_id = F.col("doc_id")
    return record(
        no_id=doc_id.isNull(), doc_id=doc_id, content=F.xxhash64(sanitise_text())
    )


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    tile_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each row's fingerprint (``node``), key (``member``) and group minimum (``least``)."""
    members = docs.select(
        simhash("text", shingle_words).alias("node"), _member_key().alias("member")
    )
    members = scratch.pin(members).rows
    nodes = scratch.pin(
        members.groupBy("node").agg(F.min("member").alias("member"))
    ).rows
    edges = build_fingerprint_edges(nodes, max_distance, tile_rows, scratch)
    return lookup(
        members, with_component_min(nodes, edges, scratch).drop("member"), "node"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, text_indices = split_words(pc.ascii_lower(texts))
    data, offsets = flatten_to_bytes(wrap_texts(words, after=" "))
    text_ends = np.cumsum(np.bincount(text_indices, minlength=len(texts)))[text_indices]
    shingle_ends = np.arange(len(words)) + shingle_words
    shingle_starts = np.flatnonzero(
        (shingle_ends <= text_ends) | (np.diff(text_indices, prepend=-1) > 0)
    )
    byte_ends = offsets[np.minimum(shingle_ends, text_ends)[shingle_starts]] - 1
    shingles = map(
        data.tobytes().__getitem__,
        map(slice, offsets[shingle_starts].tolist(), byte_ends.tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )

    # Deriving bit counts from per-text byte histograms takes 8 passes instead of 64.
    text_indices, num_bins = text_indices[shingle_starts], 256 * len(texts)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(256 * text_indices + values, minlength=num_bins)
        for values in hash_bytes
    )
    bit_counts = np.hstack(
        [
            histogram.reshape(-1, 256).astype(float) @ _BYTE_TO_BITS
            for histogram in histograms
        ]
    )
    majority_bits = (
        2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _iter_buckets(nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprint indices and bucket keys for each segment and each half of the next."""
    segments = [nodes >> offset & (1 << width) - 1 for offset, width in _SEGMENTS]
    for segment_index, segment in enumerate(segments):
        indices, codewords = golay.find_nearby_codewords(segment)
        next_segment = segments[(segment_index + 1) % len(segments)][indices]
        for half_index, half in enumerate(np.divmod(next_segment, 1 << _HALF_BITS)):
            table_id = 2 * segment_index + half_index
            yield indices, (
                table_id << golay.INDEX_BITS | codewords
            ) << _HALF_BITS | half


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted tiles and nodes so that no tile spans two batches."""
    tiles = nodes = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.append(tiles, batch["tile"])
        nodes = np.append(nodes, batch["node"])
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield tiles[:last_tile_start], nodes[:last_tile_start]
        tiles = tiles[last_tile_start:]
        nodes = nodes[last_tile_start:]
    yield tiles, nodes


def _find_near_edges(
    tiles: np.ndarray, nodes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Verify candidate pairs in all tiles at once, comparing nodes at increasing offsets."""
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    forest = SpanningForest(len(unique_nodes))
    bits = nodes.view(np.uint64)
    left = np.arange(len(nodes))
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    for offset in range(1, len(nodes)):
        left = left[left + offset < tile_ends[left]]
        if not left.size:
            break
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        forest.link(node_indices[matches], node_indices[matches + offset])
    return forest.edges(unique_nodes)
