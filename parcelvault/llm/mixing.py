"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the cumulative word count of its queue, including the document, divided by the source's target.
Scheduling documents by finish time preserves the source proportions throughout the mix, which
ends when the word budget is exhausted.

Only ids and sizes are sorted. Running totals are computed over range partitions, so the job
handles heavily skewed sources and any number of sources.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelvault.functions.frames import record
from parcelvault.llm.columns import (
    document_key,
    to_keyed_rows,
    sanitise_text,
    word_count,
)
from parcelvault.operators.joins import lookup
from parcelvault.sources.scratch import Scratch, pin

# Maps a source's name and zero-based index (code point order, nulls last) to its weight.
Weighting = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class MixPlan:
    """The ``schedule`` of a mix and its per-document ``report``.

    The schedule has one row per occurrence of a document in the mix: ``key``, ``epoch``, the
    virtual ``finish`` time and ``position``, the cumulative word count at the document's end. The
    report has one row per input row: ``doc_id``, ``size``, ``source_size``, the source's
    ``target``, the words ``taken``, ``source`` and the number of ``copies`` scheduled.
    """

    schedule: DataFrame
    report: DataFrame


def round_robin_weights(*weights: float) -> Weighting:
    """Return a weighting that assigns ``weights`` to the sources in round-robin order."""
    return lambda _, index: F.array(*map(F.lit, weights))[
        (index % len(weights)).cast("int")
    ]


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> MixPlan:
    """Plan how often and where each document (``doc_id``, ``source``, ``text``) appears in the mix.

    The budget is ``budget_share`` times the total word count, split across sources by weight. Each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by
    weight. Documents are never split, so a source can miss its target by about one document.

    Documents with no words and sources without a positive weight are excluded. Null sources are
    treated as one source. Rows with the same id, source and text are scheduled together. Ties in
    finish time are broken by document key, so the result is deterministic. The mix ends at the
    first document that exceeds the remaining budget. Other columns are ignored, and empty input
    returns an empty mix.
    """
    doc_sizes = docs.select(
        document_key().alias("key"),
        record(is_null=F.col("source").isNull(), name=F.col("source")).alias("queue"),
        word_count(sanitise_text()).alias("size"),
    )
    with Scratch(docs.sparkSession) as scratch:
        doc_sizes = scratch.pin(doc_sizes).rows
        sources, budget = _compute_source_targets(
            doc_sizes, weighting, budget_share, max_epochs, scratch
        )
        grouped = doc_sizes.where(F.col("size") > 0).groupBy("queue", "key")
        epochs = F.explode(F.sequence(F.lit(1), F.lit(max_epochs)))
        queued = grouped.agg(F.sum("size").alias("size")).withColumn("epoch", epochs)
        shuffled = queued.withColumn("draw", F.xxhash64("key", "epoch", F.lit(seed)))
        cumulative = _with_running_total(
            shuffled, ["queue"], ["epoch", "draw", "key"], scratch
        )

        active_sources = sources.where(F.col("target") > 0)
        finish_times = lookup(cumulative, active_sources, "queue", "inner").select(
            "key", "epoch", "size", (F.col("total") / F.col("target")).alias("finish")
        )
        merged = _with_running_total(
            scratch.pin(finish_times).rows, [], ["finish", "key", "epoch"], scratch
        )
        positions = merged.select(
            "key", "epoch", "finish", F.col("total").alias("position")
        )
        schedule = pin(positions.where(F.col("position") <= budget))
        return MixPlan(
            schedule, _build_report(pin(lookup(doc_sizes, sources, "queue")), schedule)
        )


def apply_mix(
    docs: DataFrame, plan: MixPlan, position_col: str | None = None
) -> DataFrame:
    """Return each row of ``docs`` once per occurrence in the plan's schedule.

    If ``position_col`` is given, add a column of that name that sorts the rows in schedule order.
    """
    scheduled = to_keyed_rows(docs, document_key()).join(plan.schedule, "key")
    if position_col is None:
        return scheduled.select("row.*")
    row_with_position = F.col("row").withField(f"`{position_col}`", F.col("position"))
    return scheduled.select(row_with_position.alias("row")).select("row.*")


def _compute_source_targets(
    doc_sizes: DataFrame,
    weighting: Weighting,
    budget_share: float,
    max_epochs: int,
    scratch: Scratch,
) -> tuple[DataFrame, float]:
    """Return the ``source_size`` and ``target`` of each ``queue``, and the total word budget.

    Uses water-filling: the words per unit of weight increase until no more sources hit their cap.
    """
    source_sizes = doc_sizes.groupBy("queue").agg(
        F.sum("size").alias("source_size"), F.lit(1).alias("size")
    )
    numbered = _with_running_total(source_sizes, [], ["queue"], scratch)
    weight = F.greatest(
        weighting(F.col("queue.name"), F.col("total") - 1), F.lit(0)
    ).cast("double")
    sources = scratch.pin(
        numbered.select("queue", "source_size", weight.alias("weight")),
        words=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    budget = budget_share * (sources.totals["words"] or 0)
    cap = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    prev_capped_count = 0
    capped_words = 0
    uncapped_weight = sources.totals["weight"]
    while uncapped_weight:
        words_per_weight = (budget - capped_words) / uncapped_weight
        is_capped = cap < F.col("weight") * words_per_weight
        capped_count, capped_words, uncapped_weight = sources.rows.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count <= prev_capped_count:
            break
        prev_capped_count = capped_count
    target = F.least(cap.cast("double"), F.col("weight") * words_per_weight)
    return sources.rows.select("queue", "source_size", target.alias("target")), budget


def _with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Add a ``total`` column with the inclusive running sum of ``size`` within each group.

    Rows are range-partitioned and materialised so that a retry cannot change the sampled bounds.
    Each partition is summed independently, then offset by the group's total in earlier partitions.
    Only groups that cross a partition boundary need an offset, so the broadcast table has fewer
    rows than there are partitions.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = scratch.pin(partitioned).rows
    keys = [*group_cols, "range"]
    subtotals = partitioned.groupBy(*keys).agg(F.sum("size").alias("sum"))
    preceding_sum = F.sum("sum").over(
        Window.partitionBy(*group_cols).orderBy("range")
    ) - F.col("sum")
    offsets = subtotals.select(*keys, preceding_sum.alias("lift")).where(
        F.col("lift") > 0
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum("size").over(window) + F.coalesce("lift", F.lit(0))
    return partitioned.join(F.broadcast(offsets), keys, "left").select(
        *df.columns, total.alias("total")
    )


def _build_report(doc_sizes: DataFrame, schedule: DataFrame) -> DataFrame:
    copies = F.coalesce("count", F.lit(0))
    return lookup(doc_sizes, schedule.groupBy("key").count(), "key").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        F.col("queue.name").alias("source"),
        copies.alias("copies"),
    )
