"""Tests for graph jobs and fuzzy matching, checked against brute-force implementations."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from parcelvault.model.star import DIM_ADDRESS
from parcelvault.operators.graphs import connected_components
from parcelvault.operators.similarity import find_similar_pairs
from parcelvault.plans import audit
from parcelvault.plans.sql_fragments import ties
from tests.support import append_input_file, create_df, collect_sorted


def reference_connected_components(member_value_pairs):
    """Return each member with its component's smallest member, member count and value count."""
    neighbours = defaultdict(set)
    for member, value in member_value_pairs:
        neighbours["member", member].add(("member", member))
        if value:
            neighbours["member", member].add(("value", value))
            neighbours["value", value].add(("member", member))
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        members = [name for kind, name in component if kind == "member"]
        summary = (min(members), len(members), len(component) - len(members))
        rows += [(member, *summary) for member in members]
    return sorted(rows)


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain_edges = [(n, n + 1) for n in range(2000)]
    star_edges = [(5000, n) for n in range(5001, 6000)]
    components_df = connected_components(
        create_df(spark, "a int, b int", [*chain_edges, *star_edges, (9, 9)])
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted(components_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(2001)),
        list(range(5000, 6000)),
    ]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_finds_all_similar_pairs_in_large_and_small_blocks(spark, max_edits):
    rng = random.Random(3)
    blocks = {
        block: {"".join(rng.choices("ab📦", k=rng.randrange(9))) for _ in range(size)}
        for block, size in enumerate([250, 60, 10, 2, 1])
    }
    blocks[0] |= {"a" * 200, "a" * 198, "a" * 100 + "b" + "a" * 99}
    rows = [(block, text) for block, texts in blocks.items() for text in texts]
    expected = [
        (block, *pair, distance)
        for block, texts in blocks.items()
        for pair in combinations(sorted(texts), 2)
        if (distance := edit_distance(*pair)) <= max_edits
    ]
    df = create_df(spark, "street int, line string", rows * 2)
    assert (
        collect_sorted(find_similar_pairs(df, ["street"], "line", max_edits))
        == expected
    )


def test_pairs_of_two_frequent_spellings_are_spread_across_partitions(spark, tmp_path):
    location = {"postal_code": "7", "country": "X"}
    street_lines = ["1 Elm Row", "1 Elm Raw"] * 3000
    addresses = (
        location | {"address_key": n, "street_line1": line}
        for n, line in enumerate(street_lines)
    )
    append_input_file(tmp_path, DIM_ADDRESS, addresses)
    pairs_df = audit.address_near_duplicates(spark, str(tmp_path))
    partition_sizes = [
        count
        for _, count in collect_sorted(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3000**2 and max(partition_sizes) < 3000**2 / 5
