"""Build and verify a complete sample star schema."""

from pyspark.sql import DataFrame, SparkSession

from parcelvault.model import star
from parcelvault.model.star import DIM_ADDRESS, DIM_CUSTOMER, DIM_DATE, FACT_SHIPMENTS
from parcelvault.operators.key_audits import star_verification
from parcelvault.plans.sample.dimensions import (
    build_address_dimension,
    build_customer_dimension,
)
from parcelvault.plans.sample.seeds import build_seed_dimension
from parcelvault.plans.sample.shipments import build_shipment_fact
from parcelvault.plans.sample.sizes import SampleSizes, generate_sequential_keys
from parcelvault.sources.calendar import calendar
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.warehouse import Warehouse


def build_sample_star(warehouse: Warehouse, sizes: SampleSizes) -> DataFrame:
    """Overwrite the eight star schema tables with sample data and verify the stored result.

    Returns each table's ``row_count`` and ``orphan_count``, the number of required foreign key
    values in the fact table with no matching row in that table.
    """
    spark = warehouse.spark
    table_dfs = {
        FACT_SHIPMENTS: build_shipment_fact(
            generate_sequential_keys(spark, FACT_SHIPMENTS, sizes.shipments), sizes
        ),
        DIM_ADDRESS: build_address_dimension(
            generate_sequential_keys(spark, DIM_ADDRESS, sizes.addresses)
        ),
        DIM_CUSTOMER: build_customer_dimension(
            generate_sequential_keys(spark, DIM_CUSTOMER, sizes.customers)
        ),
        DIM_DATE: calendar(spark),
        **{spec: build_seed_dimension(spark, spec) for spec in star.CODE_DIMENSIONS},
    }
    warehouse.replace_all(table_dfs)
    return star_verification(FACT_SHIPMENTS, warehouse.read_all(star.TABLES))


def sample_star_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and verify a sample star schema sized to match the input data."""
    return build_sample_star(
        Warehouse(spark, target), SampleSizes.like(Inputs(spark, data_dir))
    )
