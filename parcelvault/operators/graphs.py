"""Connected components and PageRank, implemented as iterative joins.

Each iteration is checkpointed to shared storage, which keeps query plans short and lets the job
survive executor loss. To handle skew from high-degree nodes, the algorithms use only aggregations
with map-side combining and joins whose skewed partitions Spark can split.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import record, union_all
from parcelvault.operators.joins import lookup
from parcelvault.session import get_shuffle_partitions
from parcelvault.sources.scratch import Scratch, pin

# With a fixed node ordering, all neighbours of a high-degree node share a label by the second
# iteration. Reseeding periodically keeps a bad ordering from slowing convergence on long chains.
_ITERATIONS_PER_ORDER = 3

# PageRank salts each source node's edges, using one salt bucket (lane) per this many edges.
_EDGES_PER_LANE = 10_000


def connected_components(
    edges_df: DataFrame, output_scratch: Scratch | None = None
) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the undirected edges (``a``, ``b``).

    Each component is labelled with one of its nodes. Nodes with only self-loops are omitted.
    The result is materialized in ``output_scratch`` if given, or otherwise left in shared storage.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours under a
    pseudo-random ordering. This contracts any graph by a constant factor, so even a long chain
    converges in a logarithmic number of progressively smaller iterations (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    with Scratch(edges_df.sparkSession) as scratch:
        remaining_edges = scratch.pin(_normalize_edges(edges_df))
        merge_dfs = []
        for iteration in count():
            merge_dfs.append(
                _select_merge_targets(
                    remaining_edges.rows, iteration // _ITERATIONS_PER_ORDER
                )
            )
            remaining_edges = scratch.pin(
                _contract_edges(remaining_edges.rows, merge_dfs[-1])
            )
            if not remaining_edges.count:
                break
        labels_df = merge_dfs.pop()
        for merge_df in reversed(merge_dfs):
            resolved_df = lookup(
                merge_df, labels_df.toDF("component", "final"), "component"
            )
            labels_df = resolved_df.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return output_scratch.pin(labels_df).rows if output_scratch else pin(labels_df)


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges_df.where(F.col("a") != F.col("b")).select(endpoints).distinct()


def _select_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    def rank_node(node_col: str) -> Column:
        return record(rank=F.xxhash64(node_col, F.lit(seed)), node=F.col(node_col))

    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_node("a"), rank_node("b")).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges_df: DataFrame, merge_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_df = lookup(
            edges_df, merge_df.toDF(endpoint, f"merged_{endpoint}"), endpoint, "inner"
        )
    return _normalize_edges(edges_df.select("merged_a", "merged_b").toDF("a", "b"))


def group_by_shared_values(member_values_df: DataFrame) -> DataFrame:
    """Group each ``member`` with all members that share a ``value``, directly or transitively.

    Returns every member with its group's ``least_member`` and its ``members`` and ``values``
    counts. Null values never match. Each member is connected only to the minimum member with the
    same value, so a value shared by n members produces n edges instead of all pairs.
    """
    with Scratch(member_values_df.sparkSession) as scratch:
        member_values_df = scratch.pin(
            member_values_df.select("member", "value").distinct()
        ).rows
        non_null_df = member_values_df.dropna(subset="value")
        owners_df = non_null_df.groupBy("value").agg(F.min("member").alias("owner"))
        edges_df = (
            lookup(non_null_df, owners_df, "value", "inner")
            .select("member", "owner")
            .toDF("a", "b")
        )
        components_df = connected_components(edges_df, scratch).toDF(
            "member", "component"
        )

        # Attribute each value only to its minimum member so that it is counted once per group.
        owned_values_df = union_all(
            [member_values_df.select("member"), owners_df.toDF("value", "member")]
        )
        members_df = owned_values_df.groupBy("member").agg(
            F.count("value").alias("owned")
        )
        labelled_df = members_df.join(components_df, "member", "left")
        labelled_df = pin(
            labelled_df.withColumn("component", F.coalesce("component", "member"))
        )
    groups_df = labelled_df.groupBy("component").agg(
        F.min("member").alias("least_member"),
        F.count("*").alias("members"),
        F.sum("owned").alias("values"),
    )
    return lookup(labelled_df, groups_df, "component").drop("component", "owned")


def page_rank(
    nodes_df: DataFrame, edges_df: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` and its ``score`` after a fixed number of PageRank iterations.

    ``nodes_df`` must list each ``node`` once. ``edges_df`` must have a positive ``weight`` for each
    ``source`` and ``target`` pair, both of which must be in ``nodes_df``. Initial scores are
    uniform, and dangling nodes (those without outgoing edges) distribute their score uniformly.

    Edges are partitioned once by source and salt bucket, then cached, so each iteration shuffles
    only the scores.
    """
    with Scratch(nodes_df.sparkSession) as scratch:
        bucket_count = F.ceil(F.count("*") / _EDGES_PER_LANE).alias("lanes")
        totals_df = edges_df.groupBy("source").agg(
            F.sum("weight").alias("total"), bucket_count
        )
        totals_df = scratch.pin(totals_df).rows
        salted_edges_df = lookup(edges_df, totals_df, "source").select(
            "source",
            F.pmod(F.xxhash64("target"), F.col("lanes")).alias("lane"),
            "target",
            (F.col("weight") / F.col("total") * damping).alias("share"),
        )
        exploded_salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias(
            "lane"
        )
        node_count = max(nodes_df.count(), 1)

        # A node's score is its incoming contributions plus a uniform base score. Scores sum to 1,
        # so the base score is derived from the contribution total observed during the write.
        contribs_df = nodes_df.select("node", F.lit(0.0).alias("received")).limit(0)
        base_score = 1 / node_count
        with _cache_partitioned(
            scratch.pin(salted_edges_df).rows, ["source", "lane"]
        ) as salted_edges_df:
            for _ in range(iterations):
                sources_df = contribs_df.toDF("source", "received").join(
                    totals_df, "source"
                )
                salted_sources_df = sources_df.select(
                    "source", exploded_salt, "received"
                )
                edges_by_target = salted_edges_df.join(
                    salted_sources_df, ["source", "lane"], "left"
                ).groupBy("target")
                sums_df = edges_by_target.agg(
                    F.sum(_compute_score(base_score) * F.col("share"))
                )
                checkpoint = scratch.pin(
                    sums_df.toDF("node", "received"), sum=F.sum("received")
                )
                contribs_df, base_score = (
                    checkpoint.rows,
                    (1 - (checkpoint.totals["sum"] or 0)) / node_count,
                )
        scored_df = nodes_df.join(contribs_df, "node", "left")
        return pin(scored_df.select("node", _compute_score(base_score).alias("score")))


@contextmanager
def _cache_partitioned(stored: DataFrame, keys: list[str]) -> Iterator[DataFrame]:
    """Yield ``stored`` repartitioned by ``keys`` and cached.

    Partitions lost with an executor are recomputed from the stored files.
    """
    cached_df = stored.repartition(
        get_shuffle_partitions(stored.sparkSession), *keys
    ).persist()
    try:
        # Joins can reuse the partitioning only after the cache is materialized.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def _compute_score(base_score: float) -> Column:
    return F.coalesce("received", F.lit(0.0)) + base_score
