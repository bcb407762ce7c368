"""Helpers for creating and unioning DataFrames and selecting the top rows per key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def record(**fields: Column) -> Column:
    """Build a struct column from the given field names and values."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], columns: Sequence[str]
) -> DataFrame:
    """Create a small literal DataFrame. Unlike ``createDataFrame``, it starts no Python workers."""
    row_structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(F.inline(row_structs)).toDF(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so hot keys add no extra cost.
    Partitioning by the key's hash first speeds up the sort: Spark compares an eight-byte prefix
    first, and tracking numbers or ids often share that prefix.
    """
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    return rows.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= n
    )


def min_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key."""
    return top_n_per_key(rows, keys, order_by, 1, "_position").drop("_position")


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order_by`` values for each key. Nulls rank lowest."""
    return top_n_per_key(
        rows, keys, [F.desc(c) for c in order_by], 1, "_position"
    ).drop("_position")


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once.

    Predicate pushdown moves a filter below a projection by inlining the projected expression at
    every reference. Spark cannot do this with the output of a generator.
    """
    return rows.select("*", F.inline(F.array(record(**columns))))
