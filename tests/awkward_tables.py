"""Small input tables that cover the edge cases their constraints allow.

All values are synthetic, and many are deliberately invalid. They are sampled from short lists so
that ties, duplicates, reverted changes and boundary values are common.
"""

import random
from datetime import date, datetime

from parcelvault.model import star
from parcelvault.model.tables import TableSpec

# Includes year boundaries, the mid-year boundary to the microsecond, and times that fall in a
# daylight saving gap or overlap in the test session's time zone.
TIMESTAMPS = [
    datetime(2025, 12, 30, 12),
    datetime(2026, 1, 1),
    datetime(2026, 1, 31, 23, 59, 59, 999999),
    datetime(2026, 2, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 8, 3, 15),
    datetime(2026, 6, 30, 23, 59, 59, 999999),
    datetime(2026, 7, 1),
    datetime(2026, 7, 1, 0, 0, 0, 1),
    datetime(2026, 9, 14, 8, 0, 0, 500000),
    datetime(2026, 11, 1, 1, 30),
    datetime(2026, 12, 31),
    datetime(2027, 1, 1),
]

_DATE_KEYS = [
    20230101,
    20240229,
    20241231,
    20250101,
    20251231,
    20260117,
    20261225,
    20261231,
]
_BAD_DATE_KEYS = [
    0,
    -1,
    -20250101,
    20250229,
    20251301,
    20250100,
    1230101,
    2147483647,
    99991231,
]
_TEXTS = ["a", "a", "a", "A", "a ", "", "\\N", "a|", "|a", "a\\", "é📦"]
_CODES = ["AA", " aa ", "BB", "cc", "D|", "  ", "EE", "FF", "GG", "HH", "II", "JJ"]
_FOREIGN_KEYS = [1] * 8 + list(range(1, 11)) * 3 + [-1, 999]

_VALUES_BY_COLUMN = {
    "tracking_number": ["HOT"] * 25
    + [f"T{number}" for number in range(50)]
    + [" hot ", "t1", "T2\t", "T|3", "", "  ", "📦" * 30],
    "customer_id": ["HOT"] * 8
    + [f"C{n}" for n in range(16)]
    + [" c1", "c2 ", "C3\t", "é", " "],
    "street_line1": ["1 Elm Row"] * 4
    + [
        "1 elm row ",
        "1 Elm Rw",
        "1 Élm Row",
        "1 Eml Row",
        "1 Elm Row📦",
        "1 Oak Row",
        "1",
        "1 E",
    ]
    + ["2 Elm Row", "1 Elm|7", "1 Elm\\", " "],
    "postal_code": ["7", "7", "7", "7", " 7", "7|7", "007", ""],
    "country": ["X"] * 6 + ["x ", "Y"],
    "email": ["a@x.example", " A@X.example", "b@x.example", "", " ", "12"]
    + [f"own{number}@x.example" for number in range(20)],
    "phone": ["1-2", "(12)", "n/a", "", "١٢"]
    + [f"555 {number}" for number in range(30)],
    "record_source": ["crm", "call_desk", "Zed", "web"],
    "load_dts": TIMESTAMPS,
    "changed_at": TIMESTAMPS,
    "ship_date_key": _DATE_KEYS * 4 + _BAD_DATE_KEYS,
    "delivery_date_key": _DATE_KEYS + _BAD_DATE_KEYS,
    "status_key": [*range(1, 13), 1, 1, 2, 2, 3, 6, 6, -1, 99],
    "weight_kg": [0.1, 0.1, 0.1, 4.0, 0.0, -1.0, 9999.99, -3.125],
    "declared_value_usd": [50.25, 50.25, 0.0, -50.25],
    "distance_km": [51.0, 51.0, 51.0, 1.0, -7.0],
    "shipping_cost_usd": [3.88, 3.88, 3.89, 3.875, 1.005, -2.675],
    "insurance_cost_usd": [0.0, 0.0, 0.0, 1.01, 0.01],
    "max_weight_kg": [0.1, 4.0, 30.0],
    "max_length_cm": [30.0, 100.0],
    "max_dimensions_cm": [
        "30x9x1",
        "9x100x20",
        "101x1x1",
        "200X1X1",
        "200x1",
        "200x1x1\n",
        "",
    ],
    "file_name": ["a.csv", "A.csv", "b.csv"],
}

_VALUES_BY_TYPE = {
    "string": _TEXTS,
    "bigint": _FOREIGN_KEYS,
    "int": [1, 1, 1, 0, 5, -2],
    "double": [1.5, 1.5, 0.0, -33.25],
    "boolean": [False, False, False, True],
    "date": [date(2025, 1, 1)] * 3 + [date(2022, 12, 25), date(2026, 1, 17)],
}

_VALID_MANIFEST_FIELDS = [
    "T1",
    "2026-02-28",
    "hot",
    "C1",
    "aa",
    "BB",
    "1.5",
    "20",
    "007",
]
_FIELD_VARIANTS = [
    [
        "",
        " t2 ",
        "📦" * 30,
        "x" * 31,
        "tracking_number",
        " tracking_number ",
        "Tracking_Number",
    ],
    [
        "",
        "2026-02-29",
        "2026-2-28",
        "28.02.2026",
        "2026-02-28\n",
        "2026-02-28T00",
        " 2024-02-29",
    ],
    ["", " c2 ", "nobody", "x" * 21],
    [" ", "é", "x" * 20],
    ["", "D|", "x" * 11, "none"],
    ["", "cc", "BB;extra"],
    ["", "1,5", "-1", "1.", ".5", "1e3", "NaN", "1.5\n", "١", " 2 "],
    ["", " ", "+1", "0.10"],
    ["", "5 km", "12\t"],
]

_ROW_COUNTS = {
    "dim_status": 12,
    "dim_customer": 16,
    "dim_address": 40,
    "fact_shipments": 120,
}


def _generate_manifest_line(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(
            [None, "", "   ", "\t", ";;;;;;;;", "T1;2026-02-28", "tracking_number"]
        )
    field_options = zip(_VALID_MANIFEST_FIELDS, _FIELD_VARIANTS)
    return ";".join(
        rng.choice(variants) if rng.random() < 0.15 else valid
        for valid, variants in field_options
    )


def _generate_row(spec: TableSpec, row_id: int, rng: random.Random) -> dict:
    is_raw = spec not in star.SOURCE_TABLES
    row = {spec.key: row_id}
    for field in spec.fields[1:]:
        is_load_metadata = field.name in (
            "load_dts",
            "record_source",
            "file_name",
            "line_number",
        )
        if field.name == "raw_line":
            value = _generate_manifest_line(rng)
        elif field.name.endswith("_code") and spec in star.CODE_DIMENSIONS:
            value = _CODES[row_id - 1]
        elif rng.random() < (
            0.25 if field.nullable else 0.03 * (is_raw and not is_load_metadata)
        ):
            value = None
        elif is_raw and field.max_length and rng.random() < 0.03:
            value = "é" * (field.max_length + rng.choice([0, 1]))
        else:
            value = rng.choice(
                _VALUES_BY_COLUMN.get(field.name) or _VALUES_BY_TYPE[field.type]
            )
        row[field.name] = value
    return row


def _generate_length_boundary_rows(spec: TableSpec, rows: list[dict]) -> list[dict]:
    """Return copies of a null-free row, each with one string at or one over its maximum length."""
    base_row = next(row for row in rows if None not in row.values())
    overrides = [
        {field.name: "📦" * (field.max_length + excess)}
        for field in spec.fields
        for excess in (0, 1)
        if field.max_length
    ]
    return [
        base_row | override | {spec.key: n}
        for n, override in enumerate(overrides, start=len(rows) + 1)
    ]
