"""Exact row numbers, medians and as-of joins that avoid shuffling a hot key into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import union_all
from parcelvault.operators.hot_keys import ALL_KEYS_HOT, HotKeys
from parcelvault.operators.timeline import (
    Timeline,
    last_non_null_before,
    aggregate_over_key,
    sum_before,
)


def add_row_numbers(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by the unique column ``order_col``."""
    timeline = Timeline.of(df, keys=(), order=[order_col], hot_keys=ALL_KEYS_HOT)
    indexed = timeline.look(**{output_col: sum_before(F.lit(1))}).rows()
    return indexed.withColumn(output_col, F.col(output_col) + 1)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median non-null value per key, averaging the middle two for an even count."""
    value_counts = (
        df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    count = F.col("count")
    count_below = F.col("below")
    total = F.col("total")
    ranked = Timeline.of(
        value_counts, keys, [value_col], hot_keys=HotKeys.of(df, keys)
    ).look(below=sum_before(count), total=aggregate_over_key(F.sum, count))
    # A middle value has at most half of the rows below it and at most half above it.
    middle_values = ranked.rows().where(
        F.greatest(count_below, total - count_below - count) * 2 <= total
    )
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias(output_col))


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    event_id: str,
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Join each event to the attributes of its key's latest version with ``load_dts <= at``.

    Attributes are null if no version matches. ``event_id`` must be unique and version keys must
    be non-null. Ties within a load go to the greatest ``prefer``. Events and versions are unioned
    and windowed rather than range-joined, so cost scales with their sum instead of their product.
    """
    attribute_cols = [
        name for name in versions.columns if name not in (key, "load_dts", *prefer)
    ]
    version_starts = versions.select(
        key,
        *prefer,
        F.col("load_dts").alias(at),
        F.lit(False).alias("_is_event"),
        F.struct(*attribute_cols).alias("_version"),
    )
    combined = union_all([events.withColumn("_is_event", F.lit(True)), version_starts])
    timeline = Timeline.of(combined, [key], [at, "_is_event", event_id], prefer)
    forward_filled = timeline.look(
        _in_force=last_non_null_before(F.col("_version"))
    ).rows()
    return forward_filled.where("_is_event").select(*events.columns, "_in_force.*")
