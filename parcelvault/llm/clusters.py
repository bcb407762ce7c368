"""Cluster near duplicates from verified pairs without materialising the full edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelvault.operators.graphs import connected_components
from parcelvault.operators.joins import lookup
from parcelvault.sources.scratch import Scratch


class SpanningForest:
    """Union-find over the members of one bucket. Emits fewer than n edges for n members."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the trees of each pair of member indices in ``left`` and ``right``."""
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def edges(self, node_ids: np.ndarray) -> pa.RecordBatch:
        """Return an edge from each non-root member (``a``) to its root (``b``), as node ids."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return pa.record_batch(
            {"a": node_ids[non_roots], "b": node_ids[self.roots[non_roots]]}
        )


def with_component_min(
    nodes_df: DataFrame, edges_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add a ``least`` column with the minimum ``member`` of each node's connected component.

    ``nodes_df`` must be unique on ``node``. Each row of ``edges_df`` connects ``a`` to ``b``.
    """
    labelled_df = nodes_df.join(connected_components(edges_df, scratch), "node", "left")
    connected_df = labelled_df.where(F.col("component").isNotNull())
    component_min_df = connected_df.groupBy("component").agg(
        F.min("member").alias("least")
    )
    # Give each isolated node its own component to avoid skew from null join keys.
    labelled_df = labelled_df.withColumn("component", F.coalesce("component", "node"))
    joined_df = lookup(labelled_df, component_min_df, "component")
    return joined_df.select(
        *nodes_df.columns, F.coalesce("least", "member").alias("least")
    )
