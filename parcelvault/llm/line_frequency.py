"""Removing the lines that many documents share, such as menus, footers and licence notices.

Built-in expressions only. Lines travel as 64-bit hashes, and every count is combined before it
is shuffled, so neither a very common line nor a very large host gathers in one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import record, with_columns_computed_once
from parcelvault.llm.columns import document_key, bind_once, sanitise_text, word_count
from parcelvault.operators.joins import lookup
from parcelvault.sources.scratch import Scratch, pin


@dataclass(frozen=True)
class LineLimits:
    """How common a line may be, and how much of a document may go before it is rejected."""

    max_host_documents: int = 4
    max_corpus_documents: int = 20
    max_removed_share: float = 0.5


def remove_frequent_lines(
    docs: DataFrame, limits: LineLimits = LineLimits()
) -> DataFrame:
    """Add ``clean_text``, ``removed_lines``, ``removed_words`` and ``depleted`` to every row.

    ``docs`` has ``doc_id``, ``text`` and ``source``, the host. A line is removed where more
    documents of the same host hold it than the limits allow, and everywhere if too many of the
    whole corpus do. Lines are compared without regard to case, punctuation, spacing and the values
    of numbers; blank lines stay. A document is depleted if it has no word left or lost more than
    ``max_removed_share`` of its words.

    A null text is empty and so depleted, and null sources form one host. Rows that repeat id,
    source and text count as one document and each get its result. Input columns with the four
    names are replaced, all others stay, and an empty table stays empty. Texts of any length are
    read whole, but shuffled only if ``text`` or ``clean_text`` is used afterwards.
    """
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.pin(_hash_lines(docs)).rows
        holders = lines.groupBy("line", "host").agg(
            F.count_distinct("key").alias("documents")
        )
        frequent = _find_frequent_lines(scratch.pin(holders).rows, limits)
        verdicts = pin(_aggregate_removals(lines, scratch.pin(frequent).rows, limits))

    key = verdicts["key"]
    verdict = verdicts["verdict"]
    results = {
        "clean_text": _drop_lines(sanitise_text(), verdict["positions"]),
        "removed_lines": F.coalesce(F.array_size(verdict["positions"]), F.lit(0)).cast(
            "long"
        ),
        "removed_words": F.coalesce(verdict["words"], F.lit(0)),
        "depleted": F.coalesce(verdict["depleted"], F.lit(True)),
    }
    # The key is computed first, or the join would shuffle the texts for it. It waits under a name
    # that is replaced anyway, so no input column is in its way.
    keyed = docs.withColumn("clean_text", document_key())
    judged = keyed.join(verdicts, F.col("clean_text") == key, "left")
    return judged.withColumns(results).drop(key, verdict)


def _normalise_line(line: Column) -> Column:
    bare = F.regexp_replace(F.lower(line), r"[\s\p{Z}\p{P}]+", "")
    return F.regexp_replace(bare, "[0-9]+", "0")


def _hash_lines(docs: DataFrame) -> DataFrame:
    split = docs.select(
        document_key().alias("key"),
        F.xxhash64("source").alias("host"),
        F.split(sanitise_text(), "\n").alias("lines"),
    )
    lines = split.select("key", "host", F.posexplode("lines").alias("position", "line"))
    counted = with_columns_computed_once(lines, words=word_count(F.col("line"))).where(
        F.col("words") > 0
    )
    return counted.withColumn("line", F.xxhash64(_normalise_line(F.col("line"))))


def _find_frequent_lines(holders: DataFrame, limits: LineLimits) -> DataFrame:
    """The pairs of ``line`` and ``host`` that break either limit."""
    totals = holders.groupBy("line").agg(F.sum("documents").alias("total"))
    common = totals.where(F.col("total") > limits.max_corpus_documents)
    too_many = (F.col("documents") > limits.max_host_documents) | F.col(
        "total"
    ).isNotNull()
    return lookup(holders, common, "line").where(too_many).select("line", "host")


def _aggregate_removals(
    lines: DataFrame, frequent: DataFrame, limits: LineLimits
) -> DataFrame:
    flagged = lines.join(
        frequent.withColumn("removed", F.lit(True)), ["line", "host"], "left"
    )
    removed_words = F.sum(F.when(F.col("removed"), F.col("words")).otherwise(0))
    words = F.sum("words")
    depleted = (removed_words > limits.max_removed_share * words) | (
        removed_words == words
    )

    # Repeated rows bring each line several times.
    once = flagged.select("key", "position", "words", "removed").distinct()
    positions = F.sort_array(
        F.collect_list(F.when(F.col("removed"), F.col("position")))
    )
    verdict = record(positions=positions, words=removed_words, depleted=depleted)
    return once.groupBy("key").agg(verdict.alias("verdict"))


def _drop_lines(text: Column, positions: Column) -> Column:
    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(F.transform(kept, lambda position: lines[position]), "\n")

    return F.when(
        F.array_size(positions) > 0, bind_once(F.split(text, "\n"), rest)
    ).otherwise(text)
