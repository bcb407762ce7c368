"""Test SimHash and embedding near-duplicate detection against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from parcelvault.llm import golay
from parcelvault.llm import simhash as simhashing
from parcelvault.llm.embedding_dedup import link_embeddings
from parcelvault.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from parcelvault.llm.subspaces import Subspaces, l2_normalise
from parcelvault.sources.scratch import Scratch
from tests.llm.corpora import (
    EXTENDED_EDGE_CASE_DOCUMENTS,
    ascii_lower,
    document,
    create_corpus_df,
    generate_text,
    split_words,
)
from tests.support import create_df, sort_rows, collect_sorted

NEAR_DUPLICATE_DOCUMENTS = [
    document(100 + n, f"{generate_text('base', 600)} {generate_text(n, n)}")
    for n in range(25)
]


def connected_components(num_nodes, edges):
    """Return, for each node, the set of nodes in its connected component."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[a]:
                components[node] = components[a]
    return components


def min_doc_id(rows, component):
    return min(
        (rows[node][0] for node in component if rows[node][0] is not None), default=None
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def near_duplicate_components(fingerprints, max_distance=4):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return connected_components(len(fingerprints), edges)


def test_golay_words_have_one_or_six_codewords_and_share_one_within_two_bits():
    flip_masks = [0, *(1 << a | 1 << b for a in range(23) for b in range(a + 1))]
    for word in random.Random(0).sample(range(2**23), 200):
        positions, indexes = golay.find_nearby_codewords(word ^ np.array(flip_masks))
        assert set(np.bincount(positions)) <= {1, 6}
        assert len(set(positions[np.isin(indexes, indexes[positions == 0])])) == len(
            flip_masks
        )


def test_fingerprints_within_hamming_distance_four_share_a_bucket():
    bit_combinations = (
        bits for weight in range(5) for bits in combinations(range(64), weight)
    )
    flip_masks = np.array(
        [to_signed_int64(sum(1 << bit for bit in bits)) for bits in bit_combinations]
    )
    for fingerprint in (0, to_signed_int64(0x9E3779B97F4A7C15)):
        shares_bucket = np.zeros(len(flip_masks), bool)
        for positions, buckets in simhashing._iter_buckets(flip_masks ^ fingerprint):
            shares_bucket[positions[np.isin(buckets, buckets[positions == 0])]] = True
        assert shares_bucket.all()


@pytest.mark.parametrize(("distance", "tile_rows"), [(4, 2048), (4, 5), (2, 20)])
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, configure, distance, tile_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1000})
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    while len(fingerprints) < 500:
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(fingerprints))
    node_index = {to_signed_int64(fp): n for n, fp in enumerate(fingerprints)}
    nodes_df = create_df(spark, "node bigint", zip(node_index))
    edges_df = build_fingerprint_edges(nodes_df, distance, tile_rows, Scratch(spark))
    actual = connected_components(
        len(fingerprints),
        ((node_index[a], node_index[b]) for a, b in collect_sorted(edges_df)),
    )
    assert actual == near_duplicate_components(fingerprints, distance)


def test_groups_match_reference_for_edge_case_and_near_duplicate_documents(spark):
    rows = EXTENDED_EDGE_CASE_DOCUMENTS + NEAR_DUPLICATE_DOCUMENTS
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = near_duplicate_components(fingerprints)
    assert (
        len({fingerprints[node] for node in components[-len(NEAR_DUPLICATE_DOCUMENTS)]})
        > 5
    )
    expected = (
        (r[0], to_signed_int64(fp), min_doc_id(rows, c))
        for r, fp, c in zip(rows, fingerprints, components)
    )
    assert collect_sorted(
        find_near_duplicate_groups(create_corpus_df(spark, rows))
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = create_corpus_df(spark, EXTENDED_EDGE_CASE_DOCUMENTS)
    rows = collect_sorted(docs_df)
    components = near_duplicate_components([reference_simhash(row[1]) for row in rows])
    expected = {
        next(rows[i] for i in c if rows[i][0] == min_doc_id(rows, c))
        for c in components
    }
    assert collect_sorted(drop_near_duplicates(docs_df)) == sort_rows(expected)


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="0 to 4"):
        build_fingerprint_edges(spark.range(1).toDF("node"), 5, 10, Scratch(spark))


@pytest.mark.parametrize("axes", [1, 3, 8])
def test_grid_pairs_in_range_points_exactly_once(axes):
    rng = np.random.default_rng(0)
    subspaces = Subspaces(64, 0.93)
    points = subspaces.coordinates(l2_normalise(rng.normal(1, 0.3, (150, 64))))[0]
    rows, cells, is_home = subspaces.cells(points, axes)
    home_cells = cells[is_home][np.argsort(rows[is_home])]
    probe_counts = np.zeros((150, 150), int)
    np.add.at(probe_counts, rows[~is_home], cells[~is_home, None] == home_cells)
    pair_counts = probe_counts + probe_counts.T + (home_cells[:, None] == home_cells)
    in_range = subspaces.in_range(points, points)
    assert in_range.sum() > 1000 and (pair_counts[in_range] == 1).all()


def generate_vector_rows():
    """Generate clusters near the cosine threshold, exact duplicates and vectors with no matches."""
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(6, 64))[rng.choice(6, 400, p=[0.5, *[0.1] * 5])]
    vectors = (
        (centroids + rng.normal(0, 0.32, centroids.shape)).astype(np.float32).tolist()
    )
    vectors += [vectors[0]] * 30 + [
        [1, 2, 3],
        [2, 4, 6.5],
        [1, 2, 3, 0],
        [3e38, 3e38],
        [1e-40] * 2,
    ]
    vectors += [None, [], [0, 0], [1, None], [1, float("nan")], [1, float("-inf")]] * 2
    rows = [
        (1000 - n, vector, int(n % 7 == 0 and n < 420))
        for n, vector in enumerate(vectors)
    ]
    return [
        *rows,
        rows[1],
        (None, vectors[2], 0),
        (None, [5], 0),
        (1, [1], None),
        (2, [1], None),
    ]


@pytest.mark.parametrize("tile_rows", [2048, 40])
def test_embedding_links_match_brute_force(spark, tile_rows):
    rows, unit_vectors = generate_vector_rows(), {}
    for n, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [0], float)
        if label is not None and np.isfinite(values).all() and values.any():
            unit_vectors[n] = values / np.linalg.norm(values)
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if (rows[a][2], len(unit_vectors[a])) == (rows[b][2], len(unit_vectors[b]))
        and unit_vectors[a] @ unit_vectors[b] >= 0.93
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    component_ids = [
        min_doc_id(rows, component)
        for component in connected_components(len(rows), edges)
    ]
    assert len(edges) > 1000 and len(set(component_ids)) > 30
    expected = (
        (r[0], degree, min_id, r[0] == min_id)
        for r, degree, min_id in zip(rows, degrees, component_ids)
    )
    result_df = link_embeddings(
        create_corpus_df(spark, rows, "embeddings"), tile_rows=tile_rows
    )
    assert collect_sorted(result_df) == sort_rows(expected)
