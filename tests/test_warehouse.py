"""Tests for warehouse tables: schema enforcement, replace/append/merge and failure recovery."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from parcelvault.model.star import DIM_STATUS
from parcelvault.model.tables import Field, keyed_table, seen_ids_table, text
from parcelvault.operators.upserts import (
    upsert_distinct_aggregates,
    upsert_latest,
    upsert_aggregates,
)
from parcelvault.session import run_concurrently
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.schema import SchemaMismatchError
from parcelvault.sources.scratch import Scratch, pin, get_checkpoint_dir, temporary_pins
from parcelvault.sources.warehouse import TABLE_SPEC_FILE, Warehouse
from tests.support import create_df, collect_sorted

PARCELS = keyed_table(
    "parcels",
    Field("id", "bigint"),
    text("label", 5),
    Field("attempts", "int", default="1"),
)
PARCELS_SCHEMA = "id int, label string, attempts int"


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, str(tmp_path)).table(PARCELS)


def test_columns_match_by_name_and_defaults_fill_only_missing_columns(spark, table):
    table.replace(create_df(spark, "extra int, label string, id int", [(0, "a", 1)]))
    table.append(create_df(spark, PARCELS_SCHEMA, [(2, "b", None)]))
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("label", "string"),
        ("attempts", "int"),
    ]
    assert collect_sorted(table.read()) == [(1, "a", 1), (2, "b", None)]


def test_missing_column_without_default_raises(spark, table):
    with pytest.raises(SchemaMismatchError, match="label"):
        table.append(create_df(spark, "id int", [(1,)]))
    assert not table.exists()


def test_replace_can_read_from_same_table(spark, table):
    table.replace(create_df(spark, PARCELS_SCHEMA, [(1, "a", 1), (2, "b", 1)]))
    table.replace(table.read().where("id = 2"))
    assert collect_sorted(table.read()) == [(2, "b", 1)]


def test_failed_write_preserves_existing_data(spark, table):
    table.replace(create_df(spark, PARCELS_SCHEMA, [(1, "a", 1)]))
    failing_col = F.when(F.col("id") == 99, F.raise_error("disk on fire")).otherwise(
        "b"
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(spark.range(100).withColumn("label", failing_col))
    assert collect_sorted(table.read()) == [(1, "a", 1)]


def test_merges_and_appends_apply_in_order_and_survive_compaction(spark, table):
    changes_schema = f"{PARCELS_SCHEMA}, is_deleted boolean"
    table.replace(
        create_df(spark, PARCELS_SCHEMA, [(1, "a", 1), (2, "b", 1), (3, "c", 1)])
    )
    table.merge(
        create_df(spark, changes_schema, [(1, "A", 2, False), (2, None, None, True)])
    )
    table.append(create_df(spark, PARCELS_SCHEMA, [(2, "back", 1), (4, "d", 1)]))
    table.merge(
        create_df(spark, changes_schema, [(4, None, None, True), (5, "e", 1, False)])
    )
    expected = [(1, "A", 2), (2, "back", 1), (3, "c", 1), (5, "e", 1)]
    assert collect_sorted(table.read()) == expected

    table.compact()
    assert collect_sorted(table.read()) == expected
    assert (table.fragments(), len(table.obsolete_folders())) == (1, 4)


@pytest.mark.usefixtures("any_size")
def test_insert_new_leaves_existing_rows_unchanged(spark, table):
    table.insert_new(create_df(spark, PARCELS_SCHEMA, [(1, "a", 1)]))
    incoming_df = create_df(spark, PARCELS_SCHEMA, [(1, "other", 1), (2, "b", 1)])
    assert [table.insert_new(incoming_df).count for _ in range(2)] == [1, 0]
    assert collect_sorted(table.read()) == [(1, "a", 1), (2, "b", 1)]
    assert table.fragments() == 2


@pytest.mark.usefixtures("any_size")
def test_upsert_latest_does_not_overwrite_newer_rows(spark, table):
    for batch in (
        [(1, "new", 5), (2, "old", 1)],
        [(1, "old", 4), (2, "new", 2), (3, "only", 1)],
    ):
        upsert_latest(table, create_df(spark, PARCELS_SCHEMA, batch), ["attempts"])
    assert collect_sorted(table.read()) == [
        (1, "new", 5),
        (2, "new", 2),
        (3, "only", 1),
    ]


@pytest.mark.usefixtures("any_size")
def test_upsert_distinct_aggregates_deduplicates_across_batches(spark, tmp_path):
    totals_spec = keyed_table("totals", text("label", 5), Field("attempts", "bigint"))
    seen_ids_spec = keyed_table("counted", Field("id", "bigint"))
    batches = [[(1, "a", 1), (1, "a", 1), (2, "b", 2)], [(1, "a", 1), (3, "a", 4)]]
    for batch_id, batch in enumerate(batches):
        warehouse = Warehouse(spark, str(tmp_path), label=f"batch.{batch_id}")
        batch_df = create_df(spark, PARCELS_SCHEMA, batch)
        table = warehouse.table(totals_spec)
        upsert_distinct_aggregates(
            table, batch_df, {"attempts": F.sum}, warehouse.table(seen_ids_spec)
        )
    assert collect_sorted(table.read()) == [("a", 5), ("b", 2)]


@pytest.mark.usefixtures("any_size")
def test_upsert_aggregates_writes_only_affected_rows(spark, table):
    table.replace(spark.range(1000).withColumn("label", F.lit("a")))
    upsert_aggregates(
        table,
        create_df(spark, PARCELS_SCHEMA, [(7, "a", 2)]),
        {"label": F.max, "attempts": F.sum},
    )
    last_write_dir = max(Path(table.folder).iterdir())
    assert collect_sorted(spark.read.parquet(str(last_write_dir))) == [
        (7, "a", 3, False)
    ]


def test_read_since_excludes_expired_rows_before_and_after_compaction(spark):
    table = Warehouse(spark).table(seen_ids_table("seen", Field("id", "bigint")))
    load_dates = [
        None,
        date(2026, 1, 31),
        date(2026, 2, 9),
        date(2026, 2, 10),
        date(2026, 3, 1),
        None,
    ]
    table.append(create_df(spark, "id bigint, load_date date", enumerate(load_dates)))
    for expired_id in (0, 5):
        table.merge(
            create_df(spark, "id bigint, load_date date", [(expired_id, load_dates[1])])
        )
        expected = [(3, load_dates[3]), (4, load_dates[4])] + [(5, None)] * (
            expired_id == 0
        )
        assert collect_sorted(table.read(since=load_dates[3])) == expected
        table.compact()
        assert (
            collect_sorted(table.read(since=load_dates[3])),
            table.read().count(),
        ) == (expected, len(load_dates))


def test_create_writes_plain_parquet_and_table_spec(spark, table):
    table.create()
    (data_dir,) = Path(table.folder).iterdir()
    assert spark.read.parquet(str(data_dir)).columns == PARCELS.columns
    table_spec = json.loads((data_dir / TABLE_SPEC_FILE).read_text())
    assert table_spec["primary_key"] == ["id"]
    assert [field["max_length"] for field in table_spec["fields"]] == [None, 5, None]
    assert [field["default"] for field in table_spec["fields"]] == [None, None, "1"]


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dim_status"):
        Inputs(spark, str(tmp_path)).read(DIM_STATUS)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        materialized = scratch.pin(spark.range(5), total=F.sum("id"))
        data_file = Path(materialized.rows.inputFiles()[0].removeprefix("file://"))
        assert (materialized.count, materialized.totals) == (5, {"total": 10})
        assert data_file.exists() and data_file.is_relative_to(
            get_checkpoint_dir(spark)
        )
    assert not data_file.exists()


def test_temporary_pins_deletes_checkpoints_from_any_thread_on_exit(spark):
    def write_checkpoint() -> Path:
        return Path(pin(spark.range(5)).inputFiles()[0].removeprefix("file://"))

    with temporary_pins(spark):
        (temp_file,) = run_concurrently(spark, [write_checkpoint])
        assert temp_file.exists()
    assert write_checkpoint().exists() and not temp_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
