"""Tests for the physical plan properties that let the jobs scale to large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from parcelvault.model.vault import SAT_SHIPMENT_FINANCIALS, SHIPMENT
from parcelvault.operators.graphs import page_rank
from parcelvault.operators.joins import add_match_flag
from parcelvault.operators.satellites import versions
from parcelvault.operators.upserts import upsert_distinct_aggregates
from parcelvault.plans import sample, vault
from parcelvault.sources.warehouse import Warehouse
from parcelvault.streaming.monitors import COUNTED_UPDATES, STATUS_COUNTS
from tests.support import create_df


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(configure, monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write, including intermediate tables."""
    configure({"spark.sql.maxMetadataStringLength": 2000})
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("any_size", ["large table"], indirect=True)
@pytest.mark.usefixtures("any_size")
def test_streaming_deduplication_pushes_down_load_date_filter(spark, written_plans):
    warehouse = Warehouse(spark)
    schema = f"{COUNTED_UPDATES.ddl}, {STATUS_COUNTS.ddl}".replace("`", "")
    counts_table = warehouse.table(STATUS_COUNTS)
    seen_ids = warehouse.table(COUNTED_UPDATES)
    for update_id, day in enumerate([date(2026, 1, 5), date(2026, 3, 9)]):
        batch_df = create_df(spark, schema, [(update_id, day, day, 1, 1, 1, 0)])
        upsert_distinct_aggregates(
            counts_table, batch_df, {"updates": F.sum, "loaded_later": F.sum}, seen_ids
        )
    scans = re.findall("FileScan .*/counted_updates/.*", "".join(written_plans))
    assert scans and all(
        "GreaterThanOrEqual(load_date,2026-03-09)" in scan for scan in scans
    )


def test_page_rank_does_not_reshuffle_edges(spark, configure, written_plans):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    edges_df = spark.range(100).selectExpr(
        "id % 7 as source", "id as target", "1 as weight"
    )
    page_rank(spark.range(100).toDF("node"), edges_df, iterations=2)
    iteration_plan = [plan for plan in written_plans if "InMemoryTableScan" in plan][-1]
    plan_above_edge_scan = iteration_plan[
        iteration_plan.index("Join") : iteration_plan.index("InMemoryTableScan")
    ]
    assert count_shuffles(plan_above_edge_scan) == 0


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id"))
    df = spark.range(100_000, numPartitions=8).withColumn("key", skewed_key)
    lookup_df = spark.range(1000).select(F.col("id") % 500).distinct()
    joined_df = (
        add_match_flag(df, "key", lookup_df, "found").groupBy("key", "found").sum("id")
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)
