"""Deterministic, hash-based pseudo-random sampling.

Each value depends only on the row's key and a salt, never on partitioning or row order, so task
retries and rebuilds on another cluster produce the same results. Different salts give independent
values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _salted_hash(key: Column, salt: int) -> Column:
    """Hash the key with a salt, upcasting integers to bigint so all widths hash the same."""
    is_narrow_int = F.typeof(key).isin("tinyint", "smallint", "int")
    bigint_hash = F.xxhash64(key.cast("string").try_cast("bigint"), F.lit(salt))
    return F.when(is_narrow_int, bigint_hash).otherwise(F.xxhash64(key, F.lit(salt)))


def uniform_int(
    key: Column, salt: int, low: Column | int, high: Column | int
) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high`` inclusive."""
    return F.pmod(_salted_hash(key, salt), F.lit(high - low + 1)) + low


def hash_bucket(key: Column, salt: int, buckets: int, first: int = 0) -> Column:
    """Hash the key into one of ``buckets`` equally likely buckets, numbered from ``first``."""
    return uniform_int(key, salt, first, first + buckets - 1).cast("int")


def category_from_draw(draw: Column, weights: Mapping[object, int]) -> Column:
    """Map a draw in ``[0, total weight)`` to a category by cumulative weight, in mapping order.

    Weights must be small integers, such as percentages.
    """
    return round_robin(
        draw, [category for category, weight in weights.items() for _ in range(weight)]
    )


def weighted_category(key: Column, salt: int, weights: Mapping[object, int]) -> Column:
    """Sample a category for the key with probability proportional to its weight."""
    return category_from_draw(hash_bucket(key, salt, sum(weights.values())), weights)


def round_robin(row_index: Column, choices: Sequence[object], hold: int = 1) -> Column:
    """Assign choices round-robin by zero-based row index, advancing every ``hold`` rows."""
    choice_index = F.pmod(F.floor(row_index / hold), F.lit(len(choices)))
    return F.get(F.lit(list(choices)), choice_index.cast("int"))


def jitter_coordinate(degrees: Column, key: Column, salt: int) -> Column:
    """Offset a coordinate by -0.298 to 0.098 degrees in steps of 0.002, to four decimal places."""
    scaled_degrees = F.rint(degrees * 10000) + uniform_int(key, salt, -149, 49) * 20
    return scaled_degrees / 10000
