"""Keeping rows out of a shuffle in which nothing could happen to them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.sources.scratch import Scratch
from parcelvault.sources.sizes import is_worth_sifting

# Few enough to broadcast a sieve for every table of a vault at once. With 2 million keys in so
# many words, about one other key in twenty passes.
_WORDS = 2**18

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A Bloom filter, as a table of 64-bit words that can be broadcast however many keys it holds.

    All rows of its keys pass, and so do those of some other keys, so an exact step must follow.
    More keys make it save less, but never make it wrong. Without ``words``, every row passes.
    Keys must have the same types wherever it is used.
    """

    words: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """The sieve of the keys that the rows have."""
        return cls.of_hashes(rows.select(F.xxhash64(*keys)))

    @classmethod
    def of_hashes(cls, hashes: DataFrame) -> BloomFilter:
        """The sieve of the keys whose ``xxhash64`` is in the table's only column."""
        by_word = hashes.toDF("_hash").groupBy(_word().alias("_word"))
        return cls(by_word.agg(F.bit_or(_bits()).alias("_bits")))

    @classmethod
    def of_repeated(cls, rows: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """The sieve of the keys that have several rows. Only their hashes are shuffled."""
        if not is_worth_sifting(rows):
            return cls()
        counts = rows.groupBy(F.xxhash64(*keys)).count()
        return cls.of_hashes(counts.where(F.col("count") > 1).drop("count"))

    def pinned(self, scratch: Scratch) -> BloomFilter:
        """The same sieve, computed once for several jobs."""
        return self if self.words is None else BloomFilter(scratch.pin(self.words).rows)

    def flagged(self, rows: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
        """Add ``flag``: whether the row passes."""
        if self.words is None:
            return rows.withColumn(flag, F.lit(True))
        hashed = rows.withColumn("_hash", F.xxhash64(*keys))
        paired = hashed.join(F.broadcast(self.words), _word() == F.col("_word"), "left")
        lacking = _bits().bitwiseAND(F.bitwise_not(F.coalesce("_bits", F.lit(0))))
        return paired.withColumn(flag, lacking == 0).drop("_hash", "_word", "_bits")

    def sift(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """The rows that pass."""
        if self.words is None:
            return rows
        return self.flagged(rows, keys, "_passes").where("_passes").drop("_passes")

    def divert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        step: Transform,
        otherwise: Transform = lambda rows: rows,
    ) -> DataFrame:
        """What ``step`` makes of the rows that pass, and ``otherwise`` of the rest."""
        if self.words is None:
            return step(rows)
        flagged = self.flagged(rows, keys, "_passes")
        passes = F.col("_passes")
        passing, rest = (
            flagged.where(side).drop("_passes") for side in (passes, ~passes)
        )
        return step(passing).unionByName(otherwise(rest))


def _word() -> Column:
    return F.expr(f"pmod(shiftright(_hash, 12), {_WORDS})")


def _bits() -> Column:
    return F.expr(
        "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63))"
    )
