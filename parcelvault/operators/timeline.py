"""Skew-resistant window functions over ordered rows per key.

A window partitioned by key sends all of a key's rows to one task. That works for most keys but
fails for one that holds a large share of the table, such as a placeholder tracking number. A
``Timeline`` detects such hot keys by sampling and processes them separately:

* ordinary keys are shuffled once and use standard windows;
* hot keys are range-partitioned into equal-sized slices and materialized once. Each slice is
  processed independently, and only per-slice summaries are joined to carry results across slices.

Sampling only decides which path a key takes. Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parcelvault.functions.frames import max_row_per_key, union_all
from parcelvault.operators.hot_keys import HotKeys
from parcelvault.session import get_shuffle_partitions
from parcelvault.sources.scratch import pin

_KEY_HASH = "_key_hash"
_SLICE = "_slice"
_PART = "_part"

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class WindowFeature:
    """A window computation over the rows of a key that can also be evaluated slice by slice.

    ``over`` evaluates it on ``value`` within a window. For hot keys, ``summary`` reduces a slice's
    values and positions to a single partial aggregate, and ``merge`` combines a row's result within
    its own slice with the result carried over from other slices, if any.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _order_insensitive(aggregate: Aggregate) -> Callable[[Column, Column], Column]:
    return lambda value, _: aggregate(value)


def lag_value(value: Column) -> WindowFeature:
    """Return the previous row's value. ``value`` must be non-null; wrap it in a struct if needed."""
    return WindowFeature(
        value, lambda v, window: F.lag(v).over(window), F.max_by, F.coalesce
    )


def lead_value(value: Column) -> WindowFeature:
    """Return the next row's value. ``value`` must be non-null; wrap it in a struct if needed."""
    return WindowFeature(
        value, lambda v, window: F.lead(v).over(window), F.min_by, F.coalesce
    )


def last_non_null_before(value: Column) -> WindowFeature:
    """Return the last non-null value in the preceding rows."""
    return WindowFeature(
        value,
        lambda v, window: F.last(v, ignorenulls=True).over(_preceding_frame(window)),
        lambda v, position: F.max_by(v, F.when(v.isNotNull(), position)),
        F.coalesce,
    )


def max_before(value: Column) -> WindowFeature:
    """Return the running maximum over the preceding rows."""
    return WindowFeature(
        value,
        lambda v, window: F.max(v).over(_preceding_frame(window)),
        _order_insensitive(F.max),
        F.greatest,
    )


def sum_before(value: Column) -> WindowFeature:
    """Return the running sum over the preceding rows, or 0 for the first row."""
    return WindowFeature(
        value,
        lambda v, window: F.coalesce(F.sum(v).over(_preceding_frame(window)), F.lit(0)),
        _order_insensitive(F.sum),
        lambda slice_sum, carried_sum: F.coalesce(slice_sum + carried_sum, slice_sum),
    )


def aggregate_over_key(aggregate: Aggregate, value: Column) -> WindowFeature:
    """Apply ``F.min``, ``F.max`` or ``F.sum`` over all rows of the key."""
    return WindowFeature(
        value,
        lambda v, window: aggregate(v).over(_unbounded_frame(window)),
        _order_insensitive(aggregate),
        lambda slice_result, key_result: F.coalesce(key_result, slice_result),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, unique per key and sort position."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame | None
    hot: DataFrame | None
    # Whether hot rows are partitioned by slice yet. Only the first ``look`` call repartitions them.
    is_gathered: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        prefer: Sequence[str] = (),
        hot_keys: HotKeys | None = None,
    ) -> Timeline:
        """Build a timeline, sampling ``df`` to detect hot keys unless ``hot_keys`` is given.

        Rows that tie on ``order`` are deduplicated, keeping the greatest ``prefer``. Without
        ``prefer``, tied rows must be exact duplicates.
        """
        ordinary, hot = (hot_keys or HotKeys.of(df, keys)).split(df, keys)
        return cls(
            tuple(keys),
            tuple(order),
            (
                None
                if ordinary is None
                else _deduplicate_ties(ordinary, keys, order, prefer)
            ),
            None if hot is None else _split_into_slices(hot, keys, order, prefer),
        )

    def look(self, **features: WindowFeature) -> Timeline:
        """Add one column per window feature, named after its keyword."""
        ordinary, hot = self.ordinary, self.hot
        if ordinary is not None:
            window = Window.partitionBy(_KEY_HASH, *self.keys).orderBy(*self.order)
            ordinary = ordinary.withColumns(
                {
                    name: feature.over(feature.value, window)
                    for name, feature in features.items()
                }
            )
        if hot is not None:
            hot = self._look_across_slices(features)
        return replace(self, ordinary=ordinary, hot=hot, is_gathered=True)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a row-wise transformation, which must preserve all columns."""
        ordinary, hot = (
            None if df is None else func(df) for df in (self.ordinary, self.hot)
        )
        return replace(self, ordinary=ordinary, hot=hot)

    def where(self, condition: Column) -> Timeline:
        """Filter rows. Window features added afterwards see only the remaining rows."""
        return self.transform(lambda df: df.where(condition))

    def changes(self, columns: Sequence[str]) -> Timeline:
        """Keep each key's first row and any row that differs from the previous in ``columns``."""
        state = F.struct(*columns)
        with_previous = self.look(_state_before=lag_value(state))
        has_changed = ~state.eqNullSafe(F.col("_state_before"))
        return with_previous.transform(
            lambda df: df.where(has_changed).drop("_state_before")
        )

    def within(self, *keys: str) -> Timeline:
        """Add partition keys without reshuffling the rows of ordinary keys."""
        return replace(self, keys=self.keys + keys)

    def rows(self) -> DataFrame:
        """Return the ordinary and hot rows as a single DataFrame."""
        dfs = (df for df in (self.ordinary, self.hot) if df is not None)
        return union_all(df.drop(_KEY_HASH, _SLICE) for df in dfs)

    def _look_across_slices(self, features: dict[str, WindowFeature]) -> DataFrame:
        carry_cols = {name: f"_others_{name}" for name in features}
        join_key = F.struct(_SLICE, *self.keys).alias(_PART)
        position = F.struct(*self.order)
        summaries = self.hot.groupBy(_SLICE, *self.keys).agg(
            *(
                feature.summary(feature.value, position).alias(carry_cols[n])
                for n, feature in features.items()
            )
        )
        across_slices = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_exprs = (
            feature.over(F.col(carry_cols[n]), across_slices).alias(carry_cols[n])
            for n, feature in features.items()
        )
        spans_slices = (F.count("*").over(_unbounded_frame(across_slices)) > 1).alias(
            "is_cut"
        )
        # Keep only keys that span multiple slices. Materializing lets Spark see the result is small.
        carryover = pin(
            summaries.select(join_key, spans_slices, *carry_exprs)
            .where("is_cut")
            .drop("is_cut")
        )

        df = self.hot.select("*", join_key).join(carryover, _PART, "left").drop(_PART)
        if not self.is_gathered:
            # Hash partitioning would put some slices in the same partition and leave tasks idle.
            df = df.repartitionById(get_shuffle_partitions(df.sparkSession), _SLICE)
        within_slice = Window.partitionBy(_SLICE, *self.keys).orderBy(*self.order)
        merged_exprs = {
            name: feature.merge(
                feature.over(feature.value, within_slice), F.col(carry_cols[name])
            )
            for name, feature in features.items()
        }
        return df.withColumns(merged_exprs).drop(*carry_cols.values())


def _deduplicate_ties(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], prefer: Sequence[str]
) -> DataFrame:
    """Keep one row per key and sort position. Later windows reuse this shuffle and sort."""
    position = F.struct(*order)
    window = Window.partitionBy(_KEY_HASH, *keys).orderBy(*order, *prefer)
    return (
        df.withColumn(_KEY_HASH, F.xxhash64(*keys))
        .withColumn("_next_position", F.lead(position).over(window))
        .where(~position.eqNullSafe(F.col("_next_position")))
        .drop("_next_position")
    )


def _split_into_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], prefer: Sequence[str]
) -> DataFrame:
    """Range-partition rows into numbered slices, deduplicating first as ties cannot be split."""
    sort_cols = [*keys, *order]
    deduplicated = max_row_per_key(df, sort_cols, prefer) if prefer else df.distinct()
    partitioned = deduplicated.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_cols
    )
    return pin(partitioned.withColumn(_SLICE, F.spark_partition_id()))
