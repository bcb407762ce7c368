"""Size estimates and thresholds for choosing a join strategy."""

from pyspark.sql import DataFrame

# Below this size, joining a table directly is cheaper than pre-filtering it.
LARGE_TABLE_BYTES = 256 * 2**20

MAX_BROADCAST_KEYS = 4_000_000


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the DataFrame's sources from plan statistics, without a job."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).computeStats().sizeInBytes())
        for i in range(leaf_nodes.size())
    )


def is_large(table: DataFrame) -> bool:
    """Return whether the table is large enough to justify extra jobs to avoid shuffling it."""
    return estimate_source_bytes(table) >= LARGE_TABLE_BYTES


def is_worth_sifting(table: DataFrame) -> bool:
    """Return whether the table is large enough to benefit from Bloom filter pre-filtering.

    Shuffling only the keys first keeps most rows out of the shuffle, which helps all but tiny tables.
    """
    return estimate_source_bytes(table) >= LARGE_TABLE_BYTES // 1024


def can_broadcast(key_count: int) -> bool:
    """Return whether ``key_count`` 8-byte keys can safely be broadcast."""
    return key_count <= MAX_BROADCAST_KEYS
