"""Build reference, hub and link rows from the first occurrence of each key or key combination."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import min_row_per_key
from parcelvault.functions.keys import hash_key
from parcelvault.model.tables import names
from parcelvault.model.vault_types import BUSINESS_KEY, Hub, Link, Reference
from parcelvault.sources.sieves import BloomFilter

LOAD_METADATA_COLUMNS = ("load_dts", "record_source")


def get_first_seen_records(staged_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key with its earliest load, breaking ties by lowest record source."""
    return min_row_per_key(
        staged_df.select(*keys, *LOAD_METADATA_COLUMNS), keys, LOAD_METADATA_COLUMNS
    )


def to_reference_rows(df: DataFrame, reference: Reference) -> DataFrame:
    """Project staged rows, already unique by business key, to the reference table's schema."""
    key, *attributes = names(reference.fields)
    return df.select(
        F.col(BUSINESS_KEY).alias(key), *attributes, *LOAD_METADATA_COLUMNS
    )


def to_hub_rows(df: DataFrame, hub: Hub) -> DataFrame:
    """Project staged rows, already unique by business key, to the hub's schema."""
    return df.select(
        hash_key(BUSINESS_KEY).alias(hub.table.key),
        F.col(BUSINESS_KEY).alias(hub.business_key.name),
        *LOAD_METADATA_COLUMNS,
    )


def build_hub_rows(staged_df: DataFrame, hub: Hub) -> DataFrame:
    """Build one hub row per business key. To load several sources, union their staged rows."""
    return to_hub_rows(
        get_first_seen_records(staged_df.dropna(subset=BUSINESS_KEY), [BUSINESS_KEY]),
        hub,
    )


def build_link_rows(
    staged_df: DataFrame, link: Link, duplicate_keys: BloomFilter = BloomFilter()
) -> DataFrame:
    """Build one link row per distinct combination of non-null member business keys.

    Combinations are deduplicated before hashing because most occur many times. A row skips
    deduplication if its own business key is a link member and is not in ``duplicate_keys``.
    """
    columns = [member.column for member in link.members]
    key_structs = [
        F.struct(
            *(F.col(source).alias(column) for source, column in zip(sources, columns))
        )
        for sources in zip(*(member.sources for member in link.members), strict=True)
    ]
    combinations_df = staged_df.select(
        F.inline(F.array(*key_structs)), *LOAD_METADATA_COLUMNS
    ).dropna(subset=columns)
    foreign_key_columns = [
        (
            hash_key(member.column).alias(member.column)
            if isinstance(member.parent, Hub)
            else member.column
        )
        for member in link.members
    ]
    own_key_columns = [
        member.column for member in link.members if member.sources == (BUSINESS_KEY,)
    ]
    dedup_filter = duplicate_keys if own_key_columns else BloomFilter()
    deduped_df = dedup_filter.divert(
        combinations_df, own_key_columns, lambda df: get_first_seen_records(df, columns)
    )
    return deduped_df.select(
        hash_key(*columns).alias(link.table.key),
        *foreign_key_columns,
        *LOAD_METADATA_COLUMNS,
    )
