"""Counts that describe a single text, from built-in expressions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import record
from parcelvault.llm.columns import WORD_PATTERN, bind_once, sanitise_text

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_START_BITS = 32


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add these counts of each row's whole ``text``, replacing any columns of the same names.

    * ``n_words``, and ``word_chars``, the code points in them;
    * ``n_symbols``: characters among ``#*$%&|<>``;
    * ``n_dup_lines``: lines that hold a word and equal an earlier line;
    * ``n_repeat_words``: words inside any three-word window that occurs more than once.

    All are 0 for a null or empty text. A text of n words takes n log n steps.
    """
    text = sanitise_text()
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    of_words = bind_once(
        words,
        lambda found: record(
            n_words=F.size(found),
            word_chars=F.length(F.concat_ws("", found)),
            n_repeat_words=_count_repeated_words(found),
        ),
    )
    repeats = bind_once(
        lines, lambda found: F.size(found) - F.size(F.array_distinct(found))
    )
    # The struct waits under a name that is replaced anyway, so no input column is in its way.
    counted = docs.withColumn("n_words", of_words)
    counts = {
        "n_words": F.col("n_words.n_words"),
        "word_chars": F.col("n_words.word_chars"),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": repeats,
        "n_repeat_words": F.col("n_words.n_repeat_words"),
    }
    return counted.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )


def _count_repeated_words(words: Column) -> Column:
    """Hashes single out the few windows that may repeat, and only those are compared as text."""

    def spelled(start: Column) -> Column:
        return record(
            text=F.concat_ws(" ", F.slice(words, start + 1, _WINDOW_WORDS)), start=start
        )

    def covered_words(starts: Column) -> Column:
        # Each window adds the words that the one before it left uncovered.
        added = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    repeated = _filter_shared_prefix(
        F.transform(_candidate_window_starts(words), spelled), lambda it: it["text"]
    )
    return bind_once(F.sort_array(repeated["start"]), covered_words)


def _candidate_window_starts(words: Column) -> Column:
    """Where windows with equal hashes start. A hash and its start sort fastest as one number."""

    def packed(_: Column, start: Column) -> Column:
        hashed = F.xxhash64(*(words[start + place] for place in range(_WINDOW_WORDS)))
        return F.shiftleft(hashed, _START_BITS) + start

    windows = F.transform(F.slice(words, _WINDOW_WORDS, F.size(words)), packed)
    suspects = _filter_shared_prefix(windows, lambda it: F.shiftright(it, _START_BITS))
    return F.transform(
        suspects, lambda it: it.bitwiseAND(2**_START_BITS - 1).cast("int")
    )


def _filter_shared_prefix(
    values: Column, leading_part: Callable[[Column], Column]
) -> Column:
    """The values whose leading part another one has too. Sorting puts such values side by side."""

    def with_a_twin(ordered: Column) -> Column:
        def equals(value: Column, index: Column) -> Column:
            return leading_part(value) == leading_part(F.get(ordered, index))

        return F.filter(ordered, lambda it, i: equals(it, i - 1) | equals(it, i + 1))

    return bind_once(F.sort_array(values), with_a_twin)
