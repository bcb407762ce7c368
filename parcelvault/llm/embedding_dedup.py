"""Near-duplicate embedding detection by a subspace pigeonhole join.

Each block is range-joined on a grid, with more axes for labels that have more vectors, and pruned
within each cell by k-d tree bounding boxes. A pair is emitted only by the first block in which it
is in range, so candidates need no shuffle to deduplicate and are verified by exact cosine
similarity in the same task. Tasks output only link counts and spanning forests. Exact duplicates
are collapsed first, and skewed cells are split into tiles. See ``subspaces`` for the geometry.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import record, union_all
from parcelvault.llm.clusters import SpanningForest, with_component_min
from parcelvault.llm.subspaces import (
    BLOCK_SIZE,
    Subspaces,
    iter_kd_tree_leaves,
    l2_normalise,
)
from parcelvault.operators.joins import lookup
from parcelvault.sources.scratch import Scratch, pin

# Approximate factor by which each grid axis reduces the cell size at typical thresholds.
_GAIN_PER_AXIS = 3.0
_PLACEMENTS_PER_BATCH = 2**14
_LEAF_ROWS = 128


def link_embeddings(
    vectors: DataFrame, threshold: float = 0.93, tile_rows: int = 8192
) -> DataFrame:
    """Link rows with the same ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    The join is exact, so no pair is missed. For each input row, return ``vec_id``; ``n_links``, the
    number of other rows linked to it; ``component_id``, the minimum id in its connected component;
    and ``kept``, whether it has that id.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths are not compared. Duplicate rows are linked to
    each other like any identical vectors. ``component_id`` is null only if all ids in the component
    are null. Other columns are ignored, and empty input returns no rows. Each task holds at most
    about twice ``tile_rows`` vectors.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    input_df = vectors.select("vec_id", "label", "embedding")
    with Scratch(vectors.sparkSession) as scratch:
        content_hash = F.unhex(F.md5(F.struct("label", "embedding").cast("string")))
        valid_df = scratch.pin(
            input_df.where(_is_valid_embedding()).withColumn("identity", content_hash)
        ).rows
        deduplicated = valid_df.groupBy("identity").agg(
            F.min("vec_id").alias("member"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("label", "embedding")),
        )
        nodes = scratch.pin(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        ).rows
        tiles = _split_into_tiles(
            _assign_cells(nodes, threshold, tile_rows), tile_rows, scratch
        )
        matches = scratch.pin(_verify_tiles(tiles, threshold)).rows

        partial_counts = [
            nodes.select(
                "node", "identity", "member", (F.col("copies") - 1).alias("links")
            ),
            matches.select("node", "links"),
        ]
        link_counts = (
            union_all(partial_counts)
            .groupBy("node")
            .agg(
                F.sum("links").alias("n_links"),
                *(F.max(name).alias(name) for name in ("identity", "member")),
            )
        )
        edges = matches.select("node", "root").toDF("a", "b")
        components = with_component_min(link_counts, edges, scratch)
        linked_df = lookup(valid_df, components, "identity").select(
            "vec_id", "n_links", "least"
        )
        invalid_df = input_df.where(~_is_valid_embedding()).select(
            "vec_id", F.lit(0), "vec_id"
        )
        result = linked_df.union(invalid_df).withColumnRenamed("least", "component_id")
        return pin(
            result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        )


def _is_valid_embedding() -> Column:
    """Check that the label is not null and the vector is non-zero, finite and free of nulls.

    Spark sorts NaN above infinity, so the min and max are enough to detect non-finite elements.
    """
    max_abs = F.greatest(
        F.abs(F.array_min("embedding")), F.abs(F.array_max("embedding"))
    )
    has_no_nulls = ~F.exists("embedding", F.isnull)
    is_valid = (
        F.col("label").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return is_valid.eqNullSafe(True)


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    return l2_normalise(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))


def _assign_cells(nodes: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """For each block, assign every vector to its home cell and replicate it to cells it probes."""
    num_axes = F.ceil(F.log(_GAIN_PER_AXIS, F.count("*") / tile_rows))
    axes_by_label = nodes.groupBy("label").agg(
        F.least(F.greatest(num_axes, F.lit(1)), F.lit(BLOCK_SIZE)).alias("axes")
    )
    vectors = lookup(nodes, axes_by_label, "label", "inner").select(
        "node",
        "copies",
        "embedding",
        "label",
        F.size("embedding").alias("dimension"),
        "axes",
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension, num_axes in set(
                zip(batch["dimension"].tolist(), batch["axes"].tolist())
            ):
                group = batch.filter(
                    pc.and_(
                        pc.equal(batch["dimension"], dimension),
                        pc.equal(batch["axes"], num_axes),
                    )
                )
                subspaces = Subspaces(dimension, threshold)
                step = _PLACEMENTS_PER_BATCH // 2**num_axes
                for start in range(0, len(group), step):
                    yield from _iter_cell_assignments(
                        group[start : start + step], subspaces, num_axes
                    )

    return vectors.mapInArrow(
        assign_batches, f"{vectors.schema.toDDL()}, block long, cell long, home boolean"
    )


def _iter_cell_assignments(
    batch: pa.RecordBatch, subspaces: Subspaces, num_axes: int
) -> Iterator[pa.RecordBatch]:
    for block, points in enumerate(
        subspaces.coordinates(_to_unit_vectors(batch["embedding"]))
    ):
        row_indices, cells, is_home = subspaces.cells(points, num_axes)
        columns = [
            *batch.take(row_indices).columns,
            np.full(len(row_indices), block),
            cells,
            is_home,
        ]
        yield pa.record_batch(columns, [*batch.schema.names, "block", "cell", "home"])


def _split_into_tiles(
    assignments: DataFrame, tile_rows: int, scratch: Scratch
) -> DataFrame:
    """Split each cell into tiles, salting build rows by ``part`` and probe rows by ``turn``.

    The cell's home rows form the build side, flagged ``resident``. Rows replicated from other cells
    probe every part. Home rows also probe the parts before their own, and pairs within a part are
    compared in its first turn.
    """
    cell_keys = ["label", "dimension", "block", "cell"]
    build_count = F.count_if("home")
    probe_count = F.count("*") - F.least(build_count, F.lit(tile_rows))
    tile_counts = assignments.groupBy(cell_keys).agg(
        F.ceil(build_count / tile_rows).alias("parts"),
        F.ceil(probe_count / tile_rows).alias("turns"),
    )
    skewed_cells = scratch.pin(tile_counts.where(F.greatest("parts", "turns") > 1)).rows
    num_parts, num_turns = (F.greatest(name, F.lit(1)) for name in ("parts", "turns"))
    part = F.pmod(F.xxhash64("node"), num_parts)
    turn = F.pmod(F.xxhash64("node", F.lit(1)), num_turns)

    def generate_tiles(count: Column, make_tile) -> Column:
        return F.transform(
            F.array_repeat(F.lit(0), count.cast("int")), lambda _, i: make_tile(i)
        )

    build_tiles = generate_tiles(
        F.when(F.col("home"), num_turns).otherwise(0),
        lambda i: record(part=part, turn=i.cast("long"), resident=F.lit(True)),
    )
    probe_tiles = generate_tiles(
        F.when(F.col("home"), part).otherwise(num_parts),
        lambda i: record(part=i.cast("long"), turn=turn, resident=F.lit(False)),
    )
    joined = assignments.join(skewed_cells, cell_keys, "left")
    return joined.select(
        *cell_keys,
        "node",
        "copies",
        "embedding",
        F.inline(F.concat(build_tiles, probe_tiles)),
    )


def _verify_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the link count and spanning forest ``root`` of each linked ``node`` in each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("resident", "descending"), ("node", "ascending")])
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        forest = SpanningForest(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        for left, right in _iter_similar_pairs(tile, threshold):
            forest.link(left, right)
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
        result = pa.table(
            {"node": nodes, "root": nodes[forest.roots], "links": link_counts}
        )
        return result.filter(link_counts > 0)

    by_tile = tiles.groupBy("label", "dimension", "block", "cell", "part", "turn")
    return by_tile.applyInArrow(verify_tile, "node long, root long, links long")


def _iter_similar_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of the similar pairs assigned to this tile. Build rows must come first."""
    dimension, block, turn = (
        tile[name][0].as_py() for name in ("dimension", "block", "turn")
    )
    subspaces = Subspaces(dimension, threshold)
    build_count = pc.sum(tile["resident"]).as_py()
    unit_vectors = _to_unit_vectors(tile["embedding"].combine_chunks())
    points = subspaces.coordinates(unit_vectors)
    # Rows still to compare with each leaf. Build rows are self-joined in the first turn only.
    is_pending = np.arange(len(tile)) >= (build_count if turn else 0)
    for left in iter_kd_tree_leaves(points[block], np.arange(build_count), _LEAF_ROWS):
        right = np.flatnonzero(
            is_pending & subspaces.in_range_of_box(points[block, left], points[block])
        )
        candidates = subspaces.in_range(points[block, left], points[block, right])
        is_pending[left] = False
        in_leaf = ~is_pending[right]
        candidates[:, in_leaf] &= left[:, None] < right[in_leaf]

        # Restrict the remaining checks to the few rows and columns that contain a candidate.
        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        candidates = candidates[rows][:, columns]
        left = left[rows]
        right = right[columns]
        for earlier_block in points[:block]:
            if candidates.any():
                candidates &= ~subspaces.in_range(
                    earlier_block[left], earlier_block[right]
                )
        if candidates.any():
            rows, columns = np.nonzero(
                candidates & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
            )
            yield left[rows], right[columns]
