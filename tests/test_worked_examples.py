"""Tests for every report and history job on a small dataset with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from parcelvault.model import star
from parcelvault.model.feeds import CUSTOMER_UPDATES, SHIPMENT_UPDATES
from parcelvault.plans import analytics, history
from tests.support import append_input_file, collect_sorted

JOIN_DATE = date(2020, 1, 1)


def at(month, day, hour=0):
    return datetime(2026, month, day, hour)


def rows(columns, *values, **common_fields):
    return [
        common_fields | dict(zip(columns.split(), row, strict=True)) for row in values
    ]


ROUTES = rows(
    "shipment_key sender_customer_key receiver_customer_key origin_address_key dest_address_key",
    *[(1, 1, 3, 1, 2), (2, 2, 3, 1, 2), (3, 3, 3, 1, 1), (4, 99, 1, 99, 1)],
    service_type_key=1,
    is_damaged=False,
    is_lost=False,
    transit_days_planned=2,
)
OUTCOMES = rows(
    "carrier_key ship_date_key delivery_date_key transit_days_actual delivery_attempts is_return",
    (1, 20241231, 20250102, 2, 1, False),
    (1, 20250102, 20250107, 5, 2, True),
    (1, 20250229, None, None, 1, False),
    (99, 20250102, None, None, 1, False),
)
MEASURES = rows(
    "weight_kg shipping_cost_usd insurance_cost_usd distance_km",
    *[(1, 10.125, 1, 100), (2, 20, 0, 300), (4, 40, 0, 5), (8, 80, 0, 5)],
)
FACT_ROWS = [
    route | outcome | measures
    for route, outcome, measures in zip(ROUTES, OUTCOMES, MEASURES)
]

TABLES = {
    star.FACT_SHIPMENTS: [*FACT_ROWS, FACT_ROWS[0]],
    star.DIM_CUSTOMER: rows(
        "customer_key customer_id", (1, "ann"), (2, " ANN"), (3, "Bo"), (4, "cy")
    ),
    star.DIM_ADDRESS: rows(
        "address_key street_line1 city",
        *[(1, "1 Elm", "Alba"), (2, "2 Oak", "Brig")],
        **dict.fromkeys(["postal_code", "country", "state_province", "region"], "X"),
    ),
    star.DIM_CARRIER: rows(
        "carrier_key carrier_code carrier_name", (1, "a", "Ant"), (2, "b", "Bee")
    ),
    star.DIM_SERVICE_TYPE: rows(
        "service_type_key service_code service_name", (1, "s", "Slow")
    ),
    star.DIM_PACKAGE_TYPE: rows("package_type_key package_code", (1, "p")),
    star.DIM_STATUS: rows(
        "status_key status_code is_terminal",
        *[(1, "NEW", False), (2, "VAN", False), (3, "DONE", True)],
        status_category="any",
    ),
    CUSTOMER_UPDATES: rows(
        "update_id load_dts email loyalty_tier",
        (1, at(1, 10), "old", "Gold"),
        (2, at(3, 1), None, "Gold"),
        (3, at(6, 15), None, "Silver"),
        (4, at(8, 1), None, "Silver"),
        **dict.fromkeys(
            ["first_name", "last_name", "customer_type", "record_source"], "x"
        ),
        customer_id="ann",
        registration_date=JOIN_DATE,
    ),
    # T1's third update is out of order: it occurred before the second and arrived after mid-year.
    SHIPMENT_UPDATES: rows(
        "update_id shipment_key tracking_number load_dts changed_at status_key carrier_key "
        "shipping_cost_usd",
        (1, 1, "t1", at(6, 1), None, 1, 1, 10),
        (2, 1, "T1", at(7, 1), at(6, 3), 1, 2, 12.5),
        (3, 1, "T1", at(7, 2), at(6, 2, 12), 2, 1, 11),
        (4, 2, "T2", at(6, 20), None, 1, 1, 7),
        (5, 2, "T2", at(7, 5), at(6, 21), 3, 1, 7),
        **{key.column: 1 for key in star.FACT_SHIPMENTS.foreign_keys[2:]},
        record_source="x",
        insurance_cost_usd=0,
        ship_date_key=20260601,
        transit_days_planned=4,
    ),
}

PARTIES = ("S", "P", "1 ELM|X|X", "1 ELM|X|X")
NAMES = ("x", "x", "x")

# Maps each job to a SQL filter on its output, followed by the expected rows.
EXAMPLES = {
    analytics.revenue_cube: (
        "service_code = 'all'",
        ("2024-12", "A", "all", 1, 1, 11.125),
        ("2024-12", "all", "all", 1, 1, 11.125),
        ("2025-01", "A", "all", 1, 2, 20),
        ("2025-01", "all", "all", 2, 10, 100),
        ("2025-01", "unknown", "all", 1, 8, 80),
        ("all", "A", "all", 3, 7, 71.125),
        ("all", "all", "all", 4, 15, 151.125),
        ("all", "unknown", "all", 1, 8, 80),
        ("unknown", "A", "all", 1, 4, 40),
        ("unknown", "all", "all", 1, 4, 40),
    ),
    analytics.carrier_scorecard: (
        "true",
        (1, 1, "Ant", "Slow", 3, 2, 0.5, 3.5, 0.5, 1 / 3, 0, 0),
        (99, 1, None, "Slow", 1, 0, None, None, None, 0, 0, 0),
    ),
    analytics.lane_volumes: (
        "true",
        ("X", "Alba", "X", "Alba", 1, 1, 4, 40, 5, 1 / 3),
        ("X", "Alba", "X", "Brig", 2, 2, 3, 30.125, 200, 2 / 3),
    ),
    analytics.daily_shipment_trend: (
        "shipped + arrived > 0 or full_date = '2025-01-06'",
        (1, date(2024, 12, 31), 1, 0, 1, 1),
        (1, date(2025, 1, 2), 1, 1, 2, 1),
        (1, date(2025, 1, 6), 0, 0, 2, 1),
        (1, date(2025, 1, 7), 0, 1, 1, 1),
        (2, date(2025, 1, 6), 0, 0, 0, 0),
    ),
    analytics.customer_activity: (
        "true",
        ("ANN", 2, 1, 1, 31.125, date(2024, 12, 31), date(2025, 1, 2)),
        ("BO", 1, 3, 1, 40, None, None),
        ("CY", 0, 0, 0, 0, None, None),
    ),
    analytics.top_senders_by_region: (
        "true",
        ("X", 1, "BO", 1, Decimal("40.00")),
        ("X", 2, "ANN", 2, Decimal("30.13")),
    ),
    history.customer_current: (
        "true",
        ("ANN", *NAMES, None, None, None, JOIN_DATE, "Silver", at(3, 1), at(6, 15)),
    ),
    history.customer_point_in_time: (
        "month(snapshot_dts) in (2, 3, 7)",
        ("ANN", at(2, 1), at(1, 10), at(1, 10)),
        ("ANN", at(3, 1), at(3, 1), at(1, 10)),
        ("ANN", at(7, 1), at(3, 1), at(6, 15)),
    ),
    history.dim_customer_history: (
        "true",
        (
            "ANN",
            at(1, 10),
            at(3, 1),
            False,
            *NAMES,
            "old",
            None,
            None,
            JOIN_DATE,
            "Gold",
        ),
        (
            "ANN",
            at(3, 1),
            at(6, 15),
            False,
            *NAMES,
            None,
            None,
            None,
            JOIN_DATE,
            "Gold",
        ),
        ("ANN", at(6, 15), None, True, *NAMES, None, None, None, JOIN_DATE, "Silver"),
    ),
    history.sender_tier_at_shipping: (
        "true",
        (1, at(6, 1), "ANN", "Gold"),
        (2, at(6, 20), "ANN", "Silver"),
    ),
    history.shipment_current_link: (
        "true",
        ("T1", "ANN", "ANN", "B", *PARTIES, at(7, 1), 2, 2),
        ("T2", "ANN", "ANN", "A", *PARTIES, at(6, 20), 1, 1),
    ),
    history.financials_as_of: (
        "true",
        ("T1", 12.5, 0, at(7, 1), at(7, 2)),
        ("T2", 7, 0, at(6, 20), None),
    ),
    history.cost_restatements: (
        "true",
        (date(2026, 6, 1), date(2026, 7, 1), 2, 1, Decimal("2.50"), Decimal("1.50")),
    ),
    history.status_intervals: (
        "tracking_number = 'T1'",
        ("T1", 1, 1, "NEW", "any", False, at(6, 1), at(6, 2, 12)),
        ("T1", 2, 2, "VAN", "any", False, at(6, 2, 12), at(6, 3)),
        ("T1", 3, 1, "NEW", "any", False, at(6, 3), None),
    ),
    history.status_as_of_bitemporal: (
        "true",
        ("T1", "NEW", "NEW", False),
        ("T2", "NEW", "DONE", True),
    ),
    history.status_transitions: (
        "true",
        ("NEW", "DONE", 1, 1, 24, 24, 24),
        ("NEW", "VAN", 1, 1, 36, 36, 36),
        ("VAN", "NEW", 1, 1, 12, 12, 12),
    ),
    history.daily_status_backlog: (
        "snapshot_date in ('2026-05-31', '2026-06-20', '2026-06-21') and status_key = 1",
        (date(2026, 5, 31), 1, "NEW", 0),
        (date(2026, 6, 20), 1, "NEW", 2),
        (date(2026, 6, 21), 1, "NEW", 1),
    ),
    history.overdue_shipments: ("true", ("T1", "NEW", 2, date(2026, 6, 5), 30)),
}


@pytest.fixture(scope="module")
def handful(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("handful")
    for spec, records in TABLES.items():
        append_input_file(input_dir, spec, records)
    return str(input_dir)


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_output_matches_expected_rows(spark, handful, job):
    condition, *expected = EXAMPLES[job]
    assert collect_sorted(job(spark, handful).where(condition)) == expected
