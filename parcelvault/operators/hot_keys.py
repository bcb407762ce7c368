"""Detection of hot (skewed) keys, which have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelvault.sources.scratch import get_active_scratch
from parcelvault.sources.sizes import can_broadcast, estimate_source_bytes

# Spark config key for the row count at which a key is considered hot.
HOT_KEY_ROWS_SETTING = "spark.parcelvault.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 100

# With the default threshold, inputs under 6 MB are not sampled. A single task reads a file of that
# size anyway, so none of its keys can overload a downstream task.
_BYTES_PER_ROW = 60


@dataclass(frozen=True, eq=False)
class HotKeys:
    """A set of hot keys, stored as a materialized DataFrame of key hashes with a known row count.

    If ``hashes`` is ``None``, all keys are hot when ``every_key`` is true, and none otherwise.
    """

    hashes: DataFrame | None = None
    every_key: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by sampling. If there are too many to broadcast, treat all as hot."""
        conf_value = df.sparkSession.conf.get(
            HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)
        )
        threshold = int(conf_value)
        if estimate_source_bytes(df) < threshold * _BYTES_PER_ROW:
            return NO_HOT_KEYS
        sample_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
        sample_df = df.select(*keys).sample(sample_threshold / threshold, seed=0)
        counts_df = (
            sample_df.groupBy(F.xxhash64(*keys))
            .count()
            .where(F.col("count") >= sample_threshold)
        )
        hot_hashes = get_active_scratch(df.sparkSession).pin(
            counts_df.drop("count").toDF("_hot_hash")
        )
        if not hot_hashes.count:
            return NO_HOT_KEYS
        return cls(hot_hashes.rows) if can_broadcast(hot_hashes.count) else ALL_KEYS_HOT

    def split(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame | None, DataFrame | None]:
        """Split ``df`` into (non-hot rows, hot rows), with ``None`` for a side that has no keys."""
        if self.hashes is None:
            return (None, df) if self.every_key else (df, None)
        hashes_df = F.broadcast(self.hashes)
        is_hot = F.xxhash64(*keys) == F.col("_hot_hash")
        return df.join(hashes_df, is_hot, "anti"), df.join(hashes_df, is_hot, "semi")


NO_HOT_KEYS = HotKeys()
ALL_KEYS_HOT = HotKeys(every_key=True)
