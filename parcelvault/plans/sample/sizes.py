"""Table sizes for the sample star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from parcelvault.model.star import DIM_ADDRESS, DIM_CUSTOMER, FACT_SHIPMENTS
from parcelvault.model.tables import TableSpec
from parcelvault.operators.audits import count_rows
from parcelvault.sources.inputs import Inputs


@dataclass(frozen=True)
class SampleSizes:
    """Row counts for the three variable-size tables in the star schema."""

    addresses: int = 10_000
    customers: int = 5_000
    shipments: int = 1_000_000

    def __post_init__(self):
        if self.shipments and not (self.addresses and self.customers):
            raise ValueError(
                "Sample shipments need at least one address and one customer"
            )

    @classmethod
    def like(cls, inputs: Inputs) -> SampleSizes:
        """Return the sizes of an existing star schema, for building a fully synthetic equivalent."""
        return cls(
            *count_distinct_keys(inputs, DIM_ADDRESS, DIM_CUSTOMER, FACT_SHIPMENTS)
        )


def count_distinct_keys(inputs: Inputs, *tables: TableSpec) -> list[int]:
    """Count the distinct primary keys in each table."""
    key_dfs = {spec: inputs.read(spec).select(spec.key).distinct() for spec in tables}
    counts = dict(count_rows(key_dfs).collect())
    return [counts[spec.name] for spec in tables]


def generate_sequential_keys(
    spark: SparkSession, table: TableSpec, count: int
) -> DataFrame:
    """Generate the table's primary key column, with values from 1 to ``count``."""
    return spark.range(1, count + 1).toDF(table.key)
