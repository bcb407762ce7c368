"""Pack documents into training sequences using the minimum bin slack heuristic.

Documents are hash-partitioned into pools of a few megabytes, so the number of pools scales with
the corpus. Each pool has thousands of lengths to combine, enough to fill nearly every sequence
exactly, so pools are tokenized and packed independently after a single shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelvault.llm.batches import find_run_bounds
from parcelvault.llm.columns import sanitise_text
from parcelvault.llm.tokenizing import BatchEncoder

_ID_BYTES = 4
_SEQUENCES_PER_POOL = 2**32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_id: int = 1,
    pool_bytes: int = 3 * 2**20,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each ``text`` is encoded with the given ``tokenizers`` file and terminated with ``eos_id``. A
    document is split only if it exceeds ``capacity``, into full sequences plus a remainder. The
    output columns are:

    * ``doc_id`` and ``doc_tokens``: the document and its length in tokens;
    * ``start`` and ``length``: the piece's span within the document;
    * ``sequence_id``: unique per sequence, but not consecutive;
    * ``offset``: the piece's position within the sequence;
    * ``token_ids``: little-endian unsigned 32-bit integers.

    A null or empty text is encoded as just ``eos_id``. Every row is packed, including duplicates
    and rows with null ids. Other columns are ignored, and empty input returns no rows. Ties in
    length are broken by id and text, so the result is deterministic across partitionings and task
    retries.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select("doc_id", sanitise_text().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ID_BYTES)).first()[0] or 1
    pool = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(math.ceil(total_bytes / pool_bytes))
    )
    pooled = texts.withColumn("pool", pool).repartition("pool")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence_counts = None, Counter()
        for pool_id, batch in _iter_pools(batches, 2 * pool_bytes):
            encoder = encoder or BatchEncoder(tokenizer_json)
            ids, doc_offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], eos_id)
            doc_indices, pieces = _split_documents(
                ids, np.diff(doc_offsets) + 1, capacity
            )
            sequence_indices, piece_offsets = pack_windows(pieces["length"], capacity)
            base_id = pool_id * _SEQUENCES_PER_POOL + sequence_counts[pool_id]
            sequence_counts[pool_id] += int(sequence_indices.max()) + 1
            placement = {
                "sequence_id": base_id + sequence_indices,
                "offset": piece_offsets,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(doc_indices), **pieces, **placement}
            )

    schema = (
        f"{texts.select('doc_id').schema.toDDL()}, start long, length long, doc_tokens long, "
        "token_ids binary, sequence_id long, offset long"
    )
    return pooled.sortWithinPartitions("pool", "doc_id", "text").mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``token_ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.rpad(token_ids, capacity * _ID_BYTES, padding).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def pack_windows(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack pieces into context windows, returning each piece's zero-based window and offset.

    Each window takes the longest remaining piece, then the multiset of remaining lengths that
    minimises the slack (Fleszar and Hindi, "New heuristics for one-dimensional bin-packing",
    2002). A pattern stays optimal while its lengths are available, so it is reused until then.
    """
    pieces_by_length = defaultdict(list)
    for piece in np.argsort(lengths, kind="stable")[::-1].tolist():
        pieces_by_length[int(lengths[piece])].append(piece)
    length_counts = {length: len(pieces) for length, pieces in pieces_by_length.items()}
    windows, offsets = np.empty((2, len(lengths)), np.int64)
    window = 0
    while length_counts:
        longest = next(iter(length_counts))
        length_counts[longest] -= 1
        pattern = Counter({longest: 1}) + solve_subset_sum(
            length_counts, capacity - longest
        )
        for _ in range(
            min(
                len(pieces_by_length[length]) // count
                for length, count in pattern.items()
            )
        ):
            offset = 0
            for length in pattern.elements():
                piece = pieces_by_length[length].pop()
                windows[piece], offsets[piece] = window, offset
                offset += length
            window += 1
        for length in pattern:
            length_counts[length] = len(pieces_by_length[length])
            if not length_counts[length]:
                del length_counts[length]
    return windows, offsets


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return how many of each length to use for the largest sum that fits in ``capacity``.

    ``reachable`` is a bitset in which bit s is set if the lengths seen so far can sum to s.
    Lengths are tried in the order of ``length_counts``, longest first, which saves short pieces
    for the windows that need them.
    """
    capacity_mask, reachable = (2 << capacity) - 1, 1
    history = []
    for length, available in length_counts.items():
        if length > capacity:
            continue
        history.append((length, reachable))
        for _ in range(min(available, capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    selected = Counter()
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> remaining & 1:
            selected[length] += 1
            remaining -= length
    return selected


def _iter_pools(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each pool's id and rows, in chunks if duplicate rows push it over ``max_bytes``."""

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        pool_bytes = Counter()
        for batch in batches:
            pool_ids = batch["pool"].to_numpy()
            for start, end in find_run_bounds(pool_ids):
                pool_id, rows = int(pool_ids[start]), batch[start:end]
                sizes = (
                    pc.binary_length(rows["text"]).to_numpy().astype(np.int64)
                    + _ID_BYTES
                )
                chunk_ids = (
                    pool_bytes[pool_id] + np.cumsum(sizes) - sizes
                ) // max_bytes
                pool_bytes[pool_id] += sizes.sum()
                yield from (
                    ((pool_id, chunk_ids[lo]), rows[lo:hi])
                    for lo, hi in find_run_bounds(chunk_ids)
                )

    for (pool_id, _), group in groupby(iter_keyed_slices(), key=itemgetter(0)):
        yield pool_id, pa.concat_batches([rows for _, rows in group])


def _split_documents(
    ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> tuple[np.ndarray, dict]:
    """Split documents every ``capacity`` tokens; return each piece's document index and columns."""
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    ) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    byte_offsets = np.append(0, np.cumsum(lengths)) * _ID_BYTES
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    token_ids = pa.Array.from_buffers(
        pa.large_binary(), len(doc_indices), buffers
    ).cast(pa.binary())
    return doc_indices, {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "token_ids": token_ids,
    }
