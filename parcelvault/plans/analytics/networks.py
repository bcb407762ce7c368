"""Customer graph analysis: entity resolution, shared-address groups and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.keys import business_key
from parcelvault.model.star import DIM_CUSTOMER, FACT_SHIPMENTS
from parcelvault.operators.graphs import group_by_shared_values, page_rank
from parcelvault.operators.joins import lookup
from parcelvault.plans.staging import (
    CUSTOMER_ADDRESS_ROLES,
    extract_customer_address_pairs,
    resolve_business_keys,
)
from parcelvault.sources.inputs import Inputs


def customer_same_as_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that share an email or phone number, directly or transitively."""
    contacts = {
        "email": F.lower(F.trim("email")),
        "phone": F.regexp_replace("phone", "[^0-9]", ""),
    }
    match_keys = (
        F.concat(F.lit(kind), F.nullif(value, F.lit("")))
        for kind, value in contacts.items()
    )
    edges = (
        Inputs(spark, data_dir)
        .read(DIM_CUSTOMER)
        .select(business_key("customer_id"), F.explode(F.array(*match_keys)))
        .toDF("member", "value")
        .dropna(subset="member")
    )
    groups = group_by_shared_values(edges).drop("values")
    return groups.toDF("customer_id", "master_id", "group_size")


def shared_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers who share an origin or destination address, directly or transitively."""
    inputs = Inputs(spark, data_dir)
    customer_addresses = extract_customer_address_pairs(
        inputs.read(FACT_SHIPMENTS)
    ).distinct()
    resolved = resolve_business_keys(
        customer_addresses, inputs, CUSTOMER_ADDRESS_ROLES, "inner"
    )
    edges = resolved.select("customer_id", "address_bk").toDF("member", "value")
    groups = group_by_shared_values(edges)
    return groups.toDF("customer_id", "group_id", "customers", "addresses")


def customer_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score customers by PageRank on the sender-to-receiver graph, weighted by shipment count."""
    inputs = Inputs(spark, data_dir)
    customers = (
        inputs.read(DIM_CUSTOMER).select(F.col("customer_key").alias("node")).distinct()
    )
    edges = (
        inputs.distinct(FACT_SHIPMENTS, "sender_customer_key", "receiver_customer_key")
        .toDF("shipment_key", "source", "target")
        .where(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    for endpoint in ("source", "target"):
        edges = lookup(edges, customers.toDF(endpoint), endpoint, "inner")
    return page_rank(customers, edges, iterations).toDF("customer_key", "score")
