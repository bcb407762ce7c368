"""Column expressions shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import record

# A word is a run of characters other than ASCII whitespace. In Spark regexes this is equivalent to
# [^\x20\x09-\x0D]+, but it matches several times faster than the explicit character class.
WORD_PATTERN = r"\S+"


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column) -> Column:
    """Count the words in a non-null text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it per element."""
    return F.transform(F.array(value), func)[0]


def document_key() -> Column:
    """Return the composite document key: ``doc_id`` plus a hash of ``source`` and ``text``.

    Rows with null or duplicate ids get distinct keys unless their source and text also match.
    """
    return record(doc_id=F.col("doc_id"), content=F.xxhash64(sanitise_text(), "source"))


def to_keyed_rows(docs_df: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and the full row as a ``row`` struct, avoiding column name collisions."""
    return docs_df.select(key.alias("key"), F.struct("*").alias("row"))
