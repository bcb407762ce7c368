"""Streaming ingestion of manifest lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.model.feeds import MANIFEST_LINES
from parcelvault.model.tables import Field, keyed_table, seen_ids_table
from parcelvault.operators.upserts import upsert_distinct_aggregates
from parcelvault.plans.star.manifests import (
    ACCEPTED,
    QUARANTINED_MANIFESTS,
    REJECTED,
    SKIPPED,
    STAGED_MANIFESTS,
    parse_manifest_lines,
    route_manifest_lines,
)
from parcelvault.session import run_concurrently
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.scratch import Scratch
from parcelvault.sources.warehouse import Warehouse
from parcelvault.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_stream,
)

_VERDICTS = (ACCEPTED, REJECTED, SKIPPED)

MANIFEST_RECEIPTS = keyed_table(
    "manifest_receipts",
    MANIFEST_LINES.field("file_name"),
    *(Field(verdict, "bigint") for verdict in _VERDICTS),
    Field("weight_kg", "double"),
    Field("last_load_dts", "timestamp_ntz"),
)
PROCESSED_LINE_IDS = seen_ids_table("receipted_lines", MANIFEST_LINES.field("line_id"))


def _update_receipts(warehouse: Warehouse, parsed: DataFrame) -> None:
    line_metrics_df = parsed.select(
        "line_id",
        F.col("load_dts").cast("date").alias("load_date"),
        "file_name",
        *(
            (F.col("verdict") == verdict).cast("int").alias(verdict)
            for verdict in _VERDICTS
        ),
        F.coalesce("weight_kg", F.lit(0.0)).alias("weight_kg"),
        F.col("load_dts").alias("last_load_dts"),
    )
    aggregations = {
        **dict.fromkeys([*_VERDICTS, "weight_kg"], F.sum),
        "last_load_dts": F.max,
    }
    receipts_table = warehouse.table(MANIFEST_RECEIPTS)
    seen_ids = warehouse.table(PROCESSED_LINE_IDS)
    upsert_distinct_aggregates(receipts_table, line_metrics_df, aggregations, seen_ids)


def _ingest_manifest_batch(warehouse: Warehouse, lines: DataFrame) -> None:
    with Scratch(warehouse.spark) as scratch:
        parsed_df = scratch.pin(parse_manifest_lines(lines)).rows
        writers = (route_manifest_lines, _update_receipts)
        run_concurrently(
            warehouse.spark,
            (partial(writer, warehouse, parsed_df) for writer in writers),
        )


def stream_manifest_intake(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Route manifest lines to staging or quarantine, and maintain a receipt of totals per file."""
    warehouse = Warehouse(spark, target)
    lines_df = Inputs(spark, data_dir).stream(MANIFEST_LINES, pace.max_files_per_batch)
    output_specs = [
        STAGED_MANIFESTS,
        QUARANTINED_MANIFESTS,
        MANIFEST_RECEIPTS,
        PROCESSED_LINE_IDS,
    ]
    run_stream(
        "manifest_intake",
        lines_df,
        _ingest_manifest_batch,
        output_specs,
        warehouse,
        pace,
    )
    return warehouse.table(MANIFEST_RECEIPTS).read()
