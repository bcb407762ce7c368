"""Unit tests for the key, date and tariff column functions."""

import hashlib
from dataclasses import replace
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from parcelvault.functions import tariff
from parcelvault.functions.dates import date_from_key, to_date_key
from parcelvault.functions.draws import hash_bucket
from parcelvault.functions.keys import (
    to_hex,
    business_key,
    format_id,
    hash_diff,
    hash_key,
)
from parcelvault.model.tables import Field
from parcelvault.sources.calendar import calendar
from tests.support import create_df, collect_sorted

EDGE_CASE_TEXTS = [None, "", " ", "a", "A", "a|", "|a", "a\\", "\\|", "\\N", "|", "\\"]


def evaluate(spark, schema, rows, expression):
    """Evaluate the expression on each row and return the values in input order."""
    return [
        value
        for (value,) in create_df(spark, schema, rows).select(expression).collect()
    ]


def test_business_key_trims_only_spaces_and_uppercases_unicode(spark):
    cases = {" ab ": "AB", "a\t": "A\t", " a": " A", "straße": "STRASSE", "  ": None}
    keys = evaluate(spark, "id string", [(text,) for text in cases], business_key("id"))
    assert keys == list(cases.values())


def test_composite_key_is_escaped_and_null_if_any_part_is_missing(spark):
    rows = [("a|b", "c"), ("a", "b|c"), ("a\\", "b"), ("a", None), (" ", "b")]
    keys = evaluate(spark, "x string, y string", rows, business_key("x", "y"))
    assert keys == ["A\\|B|C", "A|B\\|C", "A\\\\|B", None, None]


def test_hash_key_is_md5_of_normalized_keys(spark):
    rows = [(" a ", "b")]
    schema = "x string, y string"
    x, y = business_key("x"), business_key("y")
    assert evaluate(spark, schema, rows, hash_key(x)) == [hashlib.md5(b"A").digest()]
    assert evaluate(spark, schema, rows, to_hex(hash_key(x, y))) == [
        "685d9b3124d3d6e4e6260e32506211d7"
    ]


def test_link_hash_differs_for_every_combination_and_order(spark):
    pairs = list(product(filter(None, EDGE_CASE_TEXTS), repeat=2))
    hashes = evaluate(spark, "x string, y string", pairs, to_hex(hash_key("x", "y")))
    assert len(set(hashes)) == len(pairs)


def test_hash_diff_is_unique_per_payload(spark):
    pairs = list(product(EDGE_CASE_TEXTS, repeat=2))
    hash_diff_col = to_hex(hash_diff([Field("x", "string"), Field("y", "string")]))
    hashes = evaluate(spark, "x string, y string", pairs, hash_diff_col)
    assert None not in hashes
    assert len(set(hashes)) == len(pairs)


def test_hash_diff_is_consistent_with_double_equality(spark):
    rows = [(0.0,), (-0.0,), (1e-300,), (0.1 + 0.2,), (0.3,), (None,)]
    zero_hash, *other_hashes = evaluate(
        spark, "x double", rows, to_hex(hash_diff([Field("x", "double")]))
    )
    assert other_hashes[0] == zero_hash
    assert len(set(other_hashes)) == len(other_hashes)


def test_format_id_pads_without_truncating(spark):
    ids = evaluate(
        spark, "n bigint", [(7,), (1234567,)], format_id(F.col("n"), "CUST-", 6)
    )
    assert ids == ["CUST-000007", "CUST-1234567"]


def test_date_from_key_accepts_only_valid_dates(spark):
    def parse_date(key):
        try:
            return (
                date(key // 10000, key // 100 % 100, key % 100)
                if key >= 10**7
                else None
            )
        except ValueError:
            return None

    years = (999, 1000, 1582, 1900, 2000, 2024, 2025, 9999, 10000)
    keys = [year * 10000 + month_day for year in years for month_day in range(1400)]
    keys += [0, -1, -20250101, 2**31 - 1, -(2**31)]
    date_col = date_from_key(F.col("key"))
    decoded_df = create_df(spark, "key int", [(key,) for key in keys]).select(
        "key", date_col, to_date_key(date_col)
    )
    assert collect_sorted(decoded_df) == [
        (key, parse_date(key), parse_date(key) and key) for key in sorted(keys)
    ]


def test_calendar_matches_standard_library(spark):
    def expected_row(day):
        week, weekday = day.isocalendar()[1:]
        date_parts = (day.day, day.timetuple().tm_yday, week, day.month, f"{day:%b}")
        leading_values = (int(f"{day:%Y%m%d}"), day, weekday, f"{day:%a}")
        return (
            *leading_values,
            *date_parts,
            (day.month + 2) // 3,
            day.year,
            weekday > 5,
            False,
        )

    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(1096)]
    assert collect_sorted(calendar(spark)) == [expected_row(day) for day in days]


def test_shipping_cost_rounds_exact_decimal_half_away_from_zero(spark):
    weights = [
        "0.1",
        "-3.125",
        "9999.99",
        "0.004166666667",
        "0.004166666666",
        "123456789012.5",
    ]
    cases = list(product(weights, ["51", "1", "-7", "0.999999999"], [1, 7, 99, None]))

    def expected_cost(weight, distance, service):
        amount = (
            Decimal("3.5") + Decimal(weight) * Decimal("1.2") + Decimal(distance) / 200
        )
        return float(
            (amount + 50 * (service == 7)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )

    rows = [
        (float(weight), float(distance), service) for weight, distance, service in cases
    ]
    cost_col = tariff.shipping_cost(F.col("kg"), F.col("km"), F.col("service"))
    costs = evaluate(spark, "kg double, km double, service bigint", rows, cost_col)
    assert costs == [expected_cost(*case) for case in cases]
    assert costs[0] == 3.88


def test_insurance_cost_applies_only_to_insured_services(spark):
    rows = [(50.25, 3), (-50.25, 4), (50.25, 7), (None, 6), (None, 1), (50.25, None)]
    cost_col = tariff.insurance_cost(F.col("value"), F.col("service"))
    costs = evaluate(spark, "value double, service bigint", rows, cost_col)
    assert costs == [1.01, -1.01, 0.0, None, 0.0, 0.0]


def test_pricing_columns_accepts_custom_tariff(spark):
    terms = tariff.ServiceTerms(surcharge=Decimal("0.25"), planned_days=9, insured=True)
    pricing_cols = tariff.pricing_columns(
        replace(tariff.STANDARD_TARIFF, base_fee=Decimal(1), services={1: terms})
    )
    schema = "service_type_key bigint, weight_kg double, distance_km double, declared_value_usd double"
    booking_df = create_df(spark, schema, [(1, 1.0, 100.0, 100.0)])
    assert collect_sorted(booking_df.select(*pricing_cols.values())) == [(2.95, 2.0, 9)]


def test_shipping_cost_raises_on_weight_overflow(spark):
    cost_col = tariff.shipping_cost(F.col("kg"), F.lit(1.0), F.lit(1))
    with pytest.raises(Exception, match="Too large to price"):
        evaluate(spark, "kg double", [(1e18,)], cost_col)


def test_hash_bucket_is_same_for_int_and_bigint_keys(spark):
    bucket_col = hash_bucket(F.col("id"), salt=1, buckets=16)
    keys = [(key,) for key in range(-50, 50)]
    assert evaluate(spark, "id int", keys, bucket_col) == evaluate(
        spark, "id bigint", keys, bucket_col
    )
