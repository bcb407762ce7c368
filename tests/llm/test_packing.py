"""Tests for tokenization and sequence packing: token IDs, lossless round trip and padding."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelvault.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_windows,
    pack_documents,
)
from parcelvault.llm.queries import packed_pieces
from parcelvault.llm.tokenizing import BatchEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EXTENDED_EDGE_CASE_DOCUMENTS,
    document,
    create_corpus_df,
    generate_text,
)
from tests.support import collect_sorted

# Characters and strings that can affect token boundaries.
FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}",
    *"ab'sé²1.<|Я漢📦\N{COMBINING ACUTE ACCENT}\xad",
    *("'ll", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return str(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(tokenizer_dir, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]
    texts += [
        f" a{chr(code)}1 {chr(code)}'s" for code in range(0x600)
    ] + EDGE_CASE_TEXTS[1:]
    ids, offsets = BatchEncoder((tokenizer_dir / name).read_text()).encode(
        pa.array(texts)
    )
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_solution_is_optimal(length_counts, capacity):
    candidates = product(*(range(count + 1) for count in length_counts.values()))
    sums = (
        sum(length * count for length, count in zip(length_counts, candidate))
        for candidate in candidates
    )
    solution = solve_subset_sum(length_counts, capacity)
    assert solution <= Counter(length_counts)
    assert sum(solution.elements()) == max(total for total in sums if total <= capacity)


def test_fills_windows_exactly_when_first_fit_needs_an_extra_window():
    lengths = np.array([5, 4, 3, 3, 3, 2])
    windows, _ = pack_windows(lengths, 10)
    assert np.bincount(windows, lengths).tolist() == [10, 10]


def assert_gapless(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


def test_packs_every_token_of_edge_case_rows_exactly_once(
    spark, tokenizer_file, ids_of
):
    rows = [
        *EXTENDED_EDGE_CASE_DOCUMENTS,
        *[document(7, generate_text("swells its pool"))] * 300,
    ]
    packed_df = pack_documents(
        create_corpus_df(spark, rows), tokenizer_file, 64, pool_bytes=30_000
    )
    pieces = packed_df.collect()
    assert_gapless(pieces, 64)
    actual = (
        (p.doc_id, p.start, p.doc_tokens, *np.frombuffer(p.token_ids, "<u4"))
        for p in pieces
    )
    assert Counter(actual) == Counter(
        (row[0], start, len(ids), *ids[start : start + 64])
        for row, ids in ((row, ids_of(row[1])) for row in rows)
        for start in range(0, len(ids), 64)
    )


def test_packing_is_independent_of_partitioning_and_batch_size(
    spark, tokenizer_file, configure
):
    rows = [document(n, generate_text(n % 40, n % 30)) for n in range(200)]

    def pack_and_collect(rows):
        return collect_sorted(
            pack_documents(
                create_corpus_df(spark, rows), tokenizer_file, 128, pool_bytes=4000
            )
        )

    baseline = pack_and_collect(rows)
    configure({"spark.sql.shuffle.partitions": 3})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    assert pack_and_collect(rows[::-1]) == baseline


def test_assembled_sequences_are_padded(spark, tokenizer_file, ids_of):
    docs_df = create_corpus_df(
        spark, [document(1, "short"), document(2, "a longer text")]
    )
    (sequence,) = assemble_sequences(
        pack_documents(docs_df, tokenizer_file, 8), 8, pad_id=9
    ).collect()
    assert (sequence.doc_ids, sequence.lengths) == ([2, 1], [4, 2])
    expected = [*ids_of("a longer text"), *ids_of("short"), 9, 9]
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == expected


def test_packing_job_has_under_one_percent_padding_and_valid_checksums(
    spark, delivered, ids_of
):
    docs = pq.read_table(f"{delivered}/documents.parquet").to_pylist()
    ids_by_doc = {doc["doc_id"]: np.array(ids_of(doc["text"]), "<u4") for doc in docs}
    pieces = packed_pieces(spark, delivered).collect()
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens > 0.99 * 2048 * assert_gapless(pieces, 2048)
    assert all(
        p.ids_crc32 == crc32(ids_by_doc[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
