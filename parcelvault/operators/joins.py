"""Skew-resistant joins for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelvault.session import get_shuffle_partitions

_LOOKUP_KEY = "_lookup_key"
_CHUNK_ROWS = 128


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per join key ``on``.

    Spark broadcasts the table if its measured size is small. Otherwise it shuffles both sides and
    splits skewed partitions. AQE skips that split when a join shares its partitioning with an
    upstream or downstream aggregation, so the join key is wrapped in a no-op expression that no
    other partitioning matches.
    """
    columns = [on] if isinstance(on, str) else on
    join_keys = {f"{_LOOKUP_KEY}_{name}": F.greatest(name, name) for name in columns}
    join_conditions = [key == F.col(alias) for alias, key in join_keys.items()]
    return rows.join(
        table.withColumns(join_keys).drop(*columns), join_conditions, how
    ).drop(*join_keys)


def add_match_flag(
    rows: DataFrame, column: str, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true when the value of ``column`` is in ``keys_df``.

    ``keys_df`` must be a single column of distinct values. Nulls never match.
    """
    joined_df = lookup(
        rows, keys_df.toDF(column).withColumn(flag_col, F.lit(True)), column
    )
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def chunk_members_by_key(
    rows: DataFrame, key: str, member_col: str, min_members: int = 1
) -> DataFrame:
    """Collect each key's members into bounded-size ``members`` arrays for pair generation.

    The input rows must be distinct. Keys with fewer than ``min_members`` members are dropped.
    """
    counts_df = rows.groupBy(key).count().where(F.col("count") >= min_members)
    chunk_id = F.pmod(
        F.xxhash64(member_col), F.ceil(F.col("count") / _CHUNK_ROWS)
    ).alias("chunk")
    rows_by_chunk = lookup(rows, counts_df, key, "inner").groupBy(key, chunk_id)
    return rows_by_chunk.agg(
        F.sort_array(F.collect_list(member_col)).alias("members")
    ).drop("chunk")


def explode_pairs(chunk_pairs_df: DataFrame, array_columns: Sequence[str]) -> DataFrame:
    """Explode rows with two arrays from ``chunk_members_by_key`` into one row per member pair.

    Spark sizes tasks by input bytes, so the quadratic output could end up in a single task. To
    avoid this, the input is first repartitioned evenly into a fixed number of partitions.
    """
    partition_keys = (F.col(column)[0] for column in array_columns)
    pairs_df = chunk_pairs_df.repartition(
        get_shuffle_partitions(chunk_pairs_df.sparkSession), *partition_keys
    )
    for column in array_columns:
        pairs_df = pairs_df.withColumn(column, F.explode(column))
    return pairs_df
