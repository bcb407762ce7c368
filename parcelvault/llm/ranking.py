"""Top-k selection by weight, used to bound the size of model data held on every executor."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k_by_weight(
    df: DataFrame, weight: Column, tiebreakers: Sequence[str], k: int
) -> DataFrame:
    """Return the exact top ``k`` rows by positive ``weight``, ordering ties by ``tiebreakers``.

    A naive top-k sends ``k`` rows from every partition to a single task. To reduce that transfer,
    a histogram of the weights finds the lowest bucket needed, and rows below it are filtered out.
    """
    bucket = F.floor(4 * F.log2(weight))
    histogram = sorted(df.groupBy(bucket).count().collect(), reverse=True)
    for (min_bucket, _), cumulative_count in zip(
        histogram, accumulate(count for _, count in histogram)
    ):
        if cumulative_count >= k:
            df = df.where(bucket >= min_bucket)
            break
    return df.orderBy(weight.desc(), *tiebreakers).limit(k)
