"""Pieces of DuckDB SQL that the ``expected_sql`` modules share.

Those modules state, as plainly as SQL can and with no regard for scale, what each job returns.
They take nothing from the model or the operators, so that tests can hold the two against each
other. Every input table is expected as a view of its own name.
"""

from collections.abc import Iterable, Sequence

CALENDAR = """(
    SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date
    FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(day)
)"""

CALENDAR_COLUMNS = """
    strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date,
    isodow(day)::TINYINT AS day_of_week, strftime(day, '%a') AS day_name,
    day(day)::TINYINT AS day_of_month, dayofyear(day)::SMALLINT AS day_of_year,
    week(day)::TINYINT AS week_of_year, month(day)::TINYINT AS month_number,
    strftime(day, '%b') AS month_name, quarter(day)::TINYINT AS quarter,
    year(day)::SMALLINT AS year, isodow(day) > 5 AS is_weekend, false AS is_holiday
"""

DETAILS_COLUMNS = ("first_name", "last_name", "customer_type", "email", "phone")
BUSINESS_COLUMNS = ("company_name", "registration_date", "loyalty_tier")
COST_COLUMNS = ("shipping_cost_usd", "insurance_cost_usd")

OPTIONAL_COLUMNS = (
    "company_name",
    "email",
    "phone",
    "street_line2",
    "latitude",
    "longitude",
    "delivery_date",
    "delivery_date_key",
    "declared_value_usd",
    "transit_days_actual",
    "status_date",
)

# The dimension and key column that each reference of a shipment points to.
FOREIGN_KEY_PARENTS = {
    "ship_date_key": (CALENDAR, "date_key"),
    "delivery_date_key": (CALENDAR, "date_key"),
    "origin_address_key": ("dim_address", "address_key"),
    "dest_address_key": ("dim_address", "address_key"),
    "sender_customer_key": ("dim_customer", "customer_key"),
    "receiver_customer_key": ("dim_customer", "customer_key"),
    "carrier_key": ("dim_carrier", "carrier_key"),
    "service_type_key": ("dim_service_type", "service_type_key"),
    "package_type_key": ("dim_package_type", "package_type_key"),
    "status_key": ("dim_status", "status_key"),
}

PARTY_COLUMNS = (
    "sender_id, receiver_id, carrier_code, service_code, package_code, "
    "origin_address_bk, dest_address_bk"
)

_SURCHARGE = """
    if(service_type_key BETWEEN 1 AND 10, [0, 8, 15, 25, 0, 5, 50, 12, 0, 3][service_type_key], 0)
"""

SHIPPING_COST = f"""round(
    3.50 + 1.20 * weight_kg::DECIMAL(24, 8) + 0.005 * distance_km::DECIMAL(24, 8) + {_SURCHARGE}, 2
)::DOUBLE"""

INSURANCE_COST = """if(
    service_type_key IN (3, 4, 6), round(0.02 * declared_value_usd::DECIMAL(24, 8), 2), 0
)::DOUBLE"""

PLANNED_DAYS = """
    if(service_type_key BETWEEN 1 AND 10, [5, 2, 1, 0, 5, 2, 7, 14, 3, 3][service_type_key], 3)
"""


def union_all(statements: Iterable[str]) -> str:
    """The rows of all the statements."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def normalize_key(column: str) -> str:
    """A business key of one part."""
    return f"nullif(upper(trim({column}, ' ')), '')"


def _escape_key_part(value: str) -> str:
    return rf"replace(replace({value}, '\', '\\'), '|', '\|')"


ADDRESS_KEY = " || '|' || ".join(
    _escape_key_part(normalize_key(part))
    for part in ("street_line1", "postal_code", "country")
)


def hash_diff_sql(columns: Sequence[str]) -> str:
    """The hash_diff of a payload. It holds for doubles of 0, or from 0.001 to under 10^7 in
    size; the two engines print others differently."""
    parts = (
        rf"coalesce({_escape_key_part(f'{column}::VARCHAR')}, '\N')"
        for column in columns
    )
    return f"md5(concat_ws('|', {', '.join(parts)}))"


def link_hash(*keys: str) -> str:
    """The hash of a link row."""
    return "md5(" + " || '|' || ".join(map(_escape_key_part, keys)) + ")"


def parse_date_key(key: str) -> str:
    """The day that a date key spells, or null."""
    return f"if({key} >= 10000000, try_strptime({key}::VARCHAR, '%Y%m%d')::DATE, NULL)"


def is_orphan(column: str) -> str:
    """Whether a shipment's reference is null or absent from its dimension."""
    table, key = FOREIGN_KEY_PARENTS[column]
    return f"({column} IS NULL OR {column} NOT IN (SELECT parent.{key} FROM {table} AS parent))"


def shipments_with_business_key(table: str) -> str:
    """Shipments with their cleaned tracking number as ``bk``, and their decoded dates."""
    return f"""(
        SELECT *, {normalize_key("tracking_number")} AS bk, {parse_date_key("ship_date_key")} AS ship_date,
            {parse_date_key("delivery_date_key")} AS delivery_date
        FROM {table}
    )"""


SHIPMENT_FEED = shipments_with_business_key("shipment_updates")
CUSTOMER_FEED = (
    f"(SELECT *, {normalize_key('customer_id')} AS bk FROM customer_updates)"
)
ADDRESS_FEED = f"(SELECT *, {ADDRESS_KEY} AS bk FROM address_updates)"

CUSTOMER_KEYS = f"(SELECT DISTINCT customer_key, {normalize_key('customer_id')} AS bk FROM dim_customer)"
ADDRESS_KEYS = f"(SELECT DISTINCT address_key, {ADDRESS_KEY} AS bk FROM dim_address)"

DISTINCT_FACT = "(SELECT DISTINCT * FROM fact_shipments)"


def resolved(table: str) -> str:
    """Keyed shipments with the business key of each reference."""
    return f"""(
        SELECT shipment.*, sender.bk AS sender_id, receiver.bk AS receiver_id,
            origin.bk AS origin_address_bk, dest.bk AS dest_address_bk,
            {normalize_key("carrier_code")} AS carrier_code, {normalize_key("service_code")} AS service_code,
            {normalize_key("package_code")} AS package_code, {normalize_key("status_code")} AS status_code,
            status_category, is_terminal
        FROM {shipments_with_business_key(table)} AS shipment
        LEFT JOIN {CUSTOMER_KEYS} AS sender ON sender.customer_key = sender_customer_key
        LEFT JOIN {CUSTOMER_KEYS} AS receiver ON receiver.customer_key = receiver_customer_key
        LEFT JOIN {ADDRESS_KEYS} AS origin ON origin.address_key = origin_address_key
        LEFT JOIN {ADDRESS_KEYS} AS dest ON dest.address_key = dest_address_key
        LEFT JOIN dim_carrier USING (carrier_key)
        LEFT JOIN dim_service_type USING (service_type_key)
        LEFT JOIN dim_package_type USING (package_type_key)
        LEFT JOIN dim_status USING (status_key)
    )"""


def ties(table: str) -> str:
    """Resolved shipments, once for each complete pair of ``customer`` and ``address``."""
    return f"""(
        SELECT * FROM (
            SELECT *, unnest([sender_id, receiver_id]) AS customer,
                unnest([origin_address_bk, dest_address_bk]) AS address
            FROM {resolved(table)}
        ) WHERE customer IS NOT NULL AND address IS NOT NULL
    )"""


def all_not_null(columns: str) -> str:
    """Whether none of the comma-separated columns is null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns.split(", "))


def latest_row_per_load(feed: str, payload: Sequence[str]) -> str:
    """The row of a keyed feed that counts for a payload in each key's load."""
    required = ", ".join(
        ["bk", *(name for name in payload if name not in OPTIONAL_COLUMNS)]
    )
    return f"""(
        SELECT bk, load_dts, record_source, update_id, {", ".join(payload)} FROM {feed}
        WHERE {all_not_null(required)}
        QUALIFY row_number() OVER (PARTITION BY bk, load_dts ORDER BY update_id DESC) = 1
    )"""


def satellite_versions(feed: str, payload: Sequence[str]) -> str:
    """The versions that a keyed feed gives a payload."""
    changed = " OR ".join(
        f"{name} IS DISTINCT FROM lag({name}) OVER loads" for name in payload
    )
    return f"""(
        SELECT *, lead(load_dts) OVER (PARTITION BY bk ORDER BY load_dts) AS load_end_dts
        FROM (
            SELECT * FROM {latest_row_per_load(feed, payload)}
            WINDOW loads AS (PARTITION BY bk ORDER BY load_dts)
            QUALIFY row_number() OVER loads = 1 OR {changed}
        )
    )"""


STATUS_EVENTS = f"""(
    SELECT DISTINCT *, coalesce(changed_at, load_dts) AS event_time
    FROM {SHIPMENT_FEED} JOIN dim_status USING (status_key) WHERE bk IS NOT NULL
)"""

LATEST_STATUS_EVENTS = f"""(
    SELECT * FROM {STATUS_EVENTS}
    QUALIFY row_number() OVER (PARTITION BY bk ORDER BY event_time DESC, update_id DESC) = 1
)"""


def unpivot_values(table: str, skipped: str, identifier: str) -> str:
    """One row for every value of a table, as text, but for the ``skipped`` columns."""
    return f"""
        SELECT '{table}' AS table_name, *
        FROM (SELECT {identifier} AS row_id, COLUMNS(* EXCLUDE ({skipped}))::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    """


TEXT_LIMITS = """(VALUES
    ('customer_updates', 'customer_id', 20), ('customer_updates', 'first_name', 50),
    ('customer_updates', 'last_name', 50), ('customer_updates', 'company_name', 100),
    ('customer_updates', 'customer_type', 20), ('customer_updates', 'email', 100),
    ('customer_updates', 'phone', 20), ('customer_updates', 'loyalty_tier', 20),
    ('address_updates', 'street_line1', 200), ('address_updates', 'street_line2', 200),
    ('address_updates', 'city', 100), ('address_updates', 'state_province', 50),
    ('address_updates', 'postal_code', 20), ('address_updates', 'country', 50),
    ('address_updates', 'address_type', 20), ('address_updates', 'region', 50),
    ('shipment_updates', 'tracking_number', 30)
) AS limits(table_name, column_name, max_length)"""

FEED_VALUES = union_all(
    unpivot_values(feed, "update_id, load_dts, record_source, changed_at", "update_id")
    for feed in ("customer_updates", "address_updates", "shipment_updates")
)

# Distinct manifest lines with their trimmed fields as the list f.
VALIDATED_MANIFEST_LINES = r"""(
    SELECT *, CASE
        WHEN coalesce(trim(raw_line, ' '), '') = '' OR f[1] = 'tracking_number' THEN 'skipped'
        WHEN len(f) <> 9 THEN 'field_count'
        WHEN list_count(f[1:7]) < 7 OR f[9] IS NULL THEN 'missing_value'
        WHEN len(f[1]) > 30 OR len(f[3]) > 20 OR len(f[4]) > 20 OR len(f[5]) > 10 OR len(f[6]) > 10
            THEN 'too_long'
        WHEN NOT regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR coalesce(year(try_cast(f[2] AS DATE)), 0) = 0 THEN 'bad_date'
        WHEN len([x FOR x IN f[7:9] IF NOT regexp_full_match(x, '[0-9]+(\.[0-9]+)?')]) > 0
            THEN 'bad_number'
        ELSE 'accepted' END AS verdict
    FROM (
        SELECT DISTINCT *, [nullif(trim(x, ' '), '') FOR x IN string_split(raw_line, ';')] AS f
        FROM manifest_lines
    )
)"""
