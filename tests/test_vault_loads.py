"""Tests for vault loads: batching, interruptions, replays, late-arriving rows and repairs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from parcelvault.model import star
from parcelvault.model import vault as model
from parcelvault.model.bookkeeping import vault_rejects
from parcelvault.model.feeds import CHANGE_FEEDS, CUSTOMER_UPDATES
from parcelvault.operators.satellites import versions
from parcelvault.plans.sample.build import build_sample_star
from parcelvault.plans.sample.sizes import SampleSizes
from parcelvault.plans.sql_fragments import resolved
from parcelvault.plans.staging import resolve_business_keys, with_decoded_dates
from parcelvault.plans.vault.expected_sql import LNK_SHIPMENT_LOAD
from parcelvault.plans.vault.incremental import load_feeds
from parcelvault.plans.vault.marts import (
    build_shipment_mart,
    find_unrecoverable_shipments,
)
from parcelvault.plans.vault.migration import migrate_star
from parcelvault.plans.vault.repairs import vault_backfill
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.warehouse import Warehouse
from tests.support import append_input_file, collect_sorted

BUSINESS = model.SAT_CUSTOMER_BUSINESS
DETAILS = model.SAT_CUSTOMER_DETAILS
EFFECTIVITY = model.SAT_SHIPMENT_STATUS_EFF


def day(day_of_month):
    return day_of_month and datetime(2026, 1, day_of_month)


def make_customer_update(update_id, load_day, tier):
    """Build an update record for the single test customer."""
    metadata = {
        "update_id": update_id,
        "load_dts": day(load_day),
        "record_source": "crm",
    }
    details = {
        "customer_id": "c",
        "first_name": "A",
        "last_name": "B",
        "customer_type": "C",
    }
    return (
        metadata
        | details
        | {"registration_date": date(2020, 1, 1), "loyalty_tier": tier}
    )


def status(update_id, load_day, event_day, status_key):
    """Build a status update record for the single test shipment."""
    metadata = {
        "update_id": update_id,
        "load_dts": day(load_day),
        "record_source": "scanner",
    }
    return metadata | {
        "changed_at": day(event_day),
        "tracking_number": "t",
        "status_key": status_key,
    }


@pytest.fixture
def vault(spark):
    return Warehouse(spark)


def read_tier_history(vault):
    return (
        vault.table(BUSINESS.table)
        .read()
        .select("load_dts", "load_end_dts", "loyalty_tier")
    )


def test_late_change_older_than_resent_record_is_rejected_until_backfilled(
    spark, vault, tmp_path
):
    for spec in (*star.SOURCE_TABLES, *CHANGE_FEEDS):
        append_input_file(tmp_path, spec, [])
    inputs = Inputs(spark, str(tmp_path))
    rejects_table = vault.table(vault_rejects(CUSTOMER_UPDATES))
    append_input_file(
        tmp_path,
        CUSTOMER_UPDATES,
        [make_customer_update(1, 1, "A"), make_customer_update(2, 5, "A")],
    )
    load_feeds(inputs, vault, tables=[BUSINESS])

    late = make_customer_update(3, 3, "B")
    on_time = make_customer_update(4, 7, "B")
    not_yet_loaded = make_customer_update(5, 9, "Z")
    append_input_file(tmp_path, CUSTOMER_UPDATES, [late, on_time, not_yet_loaded])
    assert load_feeds(inputs, vault, day(3), day(8), [BUSINESS]) == {BUSINESS.name: 1}
    assert collect_sorted(read_tier_history(vault)) == [
        (day(1), day(7), "A"),
        (day(7), None, "B"),
    ]
    assert collect_sorted(
        rejects_table.read().select("update_id", "reject_reason")
    ) == [(3, "late")]

    report_df = vault_backfill(spark, str(tmp_path), vault.folder, day(3), day(4))
    assert (BUSINESS.name, 2, 1, 0, 4) in collect_sorted(report_df)
    assert [tier for *_, tier in collect_sorted(read_tier_history(vault))] == [
        "A",
        "B",
        "A",
        "B",
    ]
    assert rejects_table.read().isEmpty()


CHANGE_FEED_TARGET_SPECS = (
    *(table.table for table in model.CHANGE_FEED_TARGETS),
    EFFECTIVITY.event_log,
    *map(vault_rejects, CHANGE_FEEDS),
)


def assert_same_tables(vault, other_vault):
    for spec in CHANGE_FEED_TARGET_SPECS:
        assert collect_sorted(vault.table(spec).read()) == collect_sorted(
            other_vault.table(spec).read()
        ), spec.name


def test_snapshot_loads_insert_changes_and_reject_late_rows(spark, vault, tmp_path):
    for snapshot_index, (load_day, tier) in enumerate(
        [(1, "A"), (2, "A"), (4, "B"), (3, "X"), (5, "A")]
    ):
        snapshot_dir = tmp_path / str(snapshot_index)
        append_input_file(
            snapshot_dir,
            star.DIM_CUSTOMER,
            [
                make_customer_update(0, load_day, tier)
                | {"customer_key": snapshot_index}
            ],
        )
        migrate_star(
            Inputs(spark, str(snapshot_dir)), vault, day(load_day), tables=[BUSINESS]
        )
    expected = [(day(1), day(4), "A"), (day(4), day(5), "B"), (day(5), None, "A")]
    assert collect_sorted(read_tier_history(vault)) == expected
    rejects_df = vault.table(vault_rejects(star.DIM_CUSTOMER)).read()
    assert collect_sorted(rejects_df.select("loyalty_tier", "reject_reason")) == [
        ("X", "late")
    ]


def test_sample_star_round_trips_and_later_snapshot_inserts_only_changes(spark, vault):
    source = Warehouse(spark)
    build_sample_star(source, SampleSizes(addresses=50, customers=20, shipments=200))
    inputs = Inputs(spark, source.folder)
    fact_table = source.table(star.FACT_SHIPMENTS)
    migrate_star(inputs, vault)

    is_first_shipment = F.col("shipment_key") == 1
    updated_cols = {
        "status_key": F.when(is_first_shipment, F.col("status_key") % 12 + 1).otherwise(
            F.col("status_key")
        ),
        "shipping_cost_usd": F.col("shipping_cost_usd") + is_first_shipment.cast("int"),
    }
    fact_table.replace(fact_table.read().withColumns(updated_cols))
    assert collect_sorted(find_unrecoverable_shipments(inputs, vault)) == [
        (1, "TRK000000000001", "no_status")
    ]

    inserted_counts = migrate_star(inputs, vault, datetime(2026, 2, 1))
    expected_counts = {
        "sat_shipment_financials": 1,
        "lnk_shipment_status": 1,
        EFFECTIVITY.name: 2,
    }
    assert {
        name: count for name, count in inserted_counts.items() if count
    } == expected_counts
    mart_df = build_shipment_mart(vault)
    denormalized_df = resolve_business_keys(
        with_decoded_dates(fact_table.read()), inputs
    )
    assert collect_sorted(mart_df) == collect_sorted(
        denormalized_df.select(mart_df.columns)
    )
