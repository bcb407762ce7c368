"""Small test corpora. All texts are synthetic, and many are deliberate edge cases."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

# Names of the operators' intermediate and output columns, used to test for name collisions.
CLASHING_NAMES = """
    a b bucket clean_text copies count depleted epoch example key least line member node pool
    position queue range row score size target token total verdict words _lookup_key
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    seed: object, num_words: int = 80, alphabet: str = "aeilnorstu"
) -> str:
    """Generate deterministic random text with ten words per line."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 10]) + "." for start in range(0, num_words, 10)
    )


def document(doc_id: int | None, text: str | None, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One TWO three",
    "one two three four",
    "a a a a",
    "a b c a b c d\na b c a b c d\n\n \n \nend END",
    "ÉCOLE école İstanbul ß 📦 漢字 no\xa0break\N{EM SPACE}wide\x1ffield\x85next \x00",
    "12345 !!! #*$%&|<>",
    "x" * 3000,
    generate_text("long", 30_000),
    generate_text("copied"),
    generate_text("copied"),
]

# IDs are unique, as guaranteed for stored tables; all other columns contain nulls.
EDGE_CASE_DOCUMENTS = [
    document(n - 3, text, [None, "en", "de"][n % 3], ["web", None, "Zed", "é"][n % 4])
    for n, text in enumerate(EDGE_CASE_TEXTS)
]

# Adds rows that violate the unique ID guarantee: duplicate rows, a reused ID and null IDs.
EXTENDED_EDGE_CASE_DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *EDGE_CASE_DOCUMENTS[-1:] * 2,
    EDGE_CASE_DOCUMENTS[0],
    document(1, generate_text("reused id")),
    document(None, generate_text("no id")),
    document(None, generate_text("no id either")),
    (None,) * 5,
]


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    """Create a DataFrame from the rows, with an extra column for each of ``CLASHING_NAMES``."""
    extra_columns = {column: F.lit(f"extra {column}") for column in CLASHING_NAMES}
    return (
        spark.createDataFrame(table(name, rows))
        .repartition(3)
        .withColumns(extra_columns)
    )


def apply_to_texts(spark: SparkSession, column_fn, texts: list[str | None]) -> list:
    """Apply a column function to the texts and return the results in input order."""
    docs_df = create_corpus_df(
        spark, (document(n, text) for n, text in enumerate(texts))
    )
    return [
        value
        for _, value in sorted(docs_df.select("doc_id", column_fn("text")).collect())
    ]


def write_corpus(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write a corpus as Parquet files and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
