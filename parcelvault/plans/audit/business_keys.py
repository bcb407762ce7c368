"""Audits for business key collisions and near-duplicate addresses that a hub would not merge."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.frames import record, union_all
from parcelvault.functions.keys import business_key
from parcelvault.model.star import DIM_ADDRESS
from parcelvault.model.vault import ADDRESS, CUSTOMER, SHIPMENT, Entity
from parcelvault.model.vault_types import BUSINESS_KEY
from parcelvault.operators.joins import explode_pairs, chunk_members_by_key
from parcelvault.operators.similarity import find_similar_pairs
from parcelvault.sources.inputs import Inputs


def _find_key_collisions(inputs: Inputs, entity: Entity) -> DataFrame:
    surrogate_key = entity.star_table.key
    return (
        inputs.distinct(entity.star_table, *entity.key_columns)
        .groupBy(business_key(*entity.key_columns).alias(BUSINESS_KEY))
        .agg(
            F.count("*").alias("key_count"),
            F.min(surrogate_key).alias("least_key"),
            F.max(surrogate_key).alias("greatest_key"),
            F.count_distinct(*entity.key_columns).alias("spellings"),
        )
        .where(F.col(BUSINESS_KEY).isNotNull() & (F.col("key_count") > 1))
    )


def business_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the business keys that map to more than one surrogate key."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        _find_key_collisions(inputs, entity).select(F.lit(name).alias("entity"), "*")
        for name, entity in {
            "shipment": SHIPMENT,
            "customer": CUSTOMER,
            "address": ADDRESS,
        }.items()
    )


def address_near_duplicates(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """List address pairs whose street lines differ by an edit distance of 1 to ``max_edits``.

    Both addresses must have the same postal code, country and house number.
    """
    normalised_cols = (business_key(name).alias(name) for name in ADDRESS.key_columns)
    addresses = (
        Inputs(spark, data_dir)
        .read(DIM_ADDRESS)
        .select("address_key", *normalised_cols)
        .dropna()
        .withColumn("house_number", F.substring_index("street_line1", " ", 1))
    )
    pairs = find_similar_pairs(
        addresses, ["postal_code", "country", "house_number"], "street_line1", max_edits
    )

    def build_join_key(street_col: str) -> Column:
        return record(
            street=F.col(street_col),
            code=F.col("postal_code"),
            country=F.col("country"),
        )

    address_keys = addresses.select(
        build_join_key("street_line1").alias("line"), "address_key"
    ).distinct()
    key_chunks = chunk_members_by_key(address_keys, "line", "address_key")
    for side in "ab":
        keyed_pairs = pairs.withColumn("line", build_join_key(f"text_{side}"))
        pairs = keyed_pairs.join(key_chunks.toDF("line", f"key_{side}"), "line")
    return explode_pairs(
        pairs.select("key_a", "key_b", "edits"), ["key_a", "key_b"]
    ).select(
        F.least("key_a", "key_b").alias("address_key_a"),
        F.greatest("key_a", "key_b").alias("address_key_b"),
        "edits",
    )
