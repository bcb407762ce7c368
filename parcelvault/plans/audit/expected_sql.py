"""DuckDB reference queries for the expected output of the exact (non-approximate) audits."""

from parcelvault.plans.sql_fragments import (
    ADDRESS_KEY,
    FEED_VALUES,
    INSURANCE_COST,
    OPTIONAL_COLUMNS,
    FOREIGN_KEY_PARENTS,
    PLANNED_DAYS,
    SHIPPING_COST,
    TEXT_LIMITS,
    normalize_key,
    is_orphan,
    union_all,
)

_STAR_KEYS = {
    "dim_address": "address_key",
    "dim_carrier": "carrier_key",
    "dim_customer": "customer_key",
    "dim_package_type": "package_type_key",
    "dim_service_type": "service_type_key",
    "dim_status": "status_key",
    "fact_shipments": "shipment_key",
}

STAR_ROW_COUNTS = f"""
SELECT 'DIM_DATE' AS table_name, 1096::BIGINT AS row_count
UNION ALL {union_all(f"SELECT upper('{table}'), count(*) FROM {table}" for table in _STAR_KEYS)}
ORDER BY table_name
"""

STAR_ORPHAN_COUNTS = f"""
SELECT count(*) FILTER ({is_orphan("ship_date_key")}) AS orphan_ship_dates,
    count(*) FILTER ({is_orphan("origin_address_key")}) AS orphan_origins,
    count(*) FILTER ({is_orphan("dest_address_key")}) AS orphan_destinations,
    count(*) FILTER ({is_orphan("sender_customer_key")}) AS orphan_senders,
    count(*) FILTER ({is_orphan("receiver_customer_key")}) AS orphan_receivers,
    count(*) FILTER ({is_orphan("carrier_key")}) AS orphan_carriers,
    count(*) FILTER ({is_orphan("service_type_key")}) AS orphan_service_types,
    count(*) FILTER ({is_orphan("package_type_key")}) AS orphan_package_types,
    count(*) FILTER ({is_orphan("status_key")}) AS orphan_statuses
FROM fact_shipments
"""

FOREIGN_KEY_AUDIT = union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS checked_rows,
        count({column}) FILTER ({is_orphan(column)}) AS violations,
        count(DISTINCT {column}) FILTER ({is_orphan(column)}) AS missing_keys
    FROM {table}
    """
    for table in ("fact_shipments", "shipment_updates")
    for column in FOREIGN_KEY_PARENTS
)

PRIMARY_KEY_AUDIT = union_all(f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
        count(*) - 1 AS surplus_rows
    FROM {table} GROUP BY {key} HAVING count(*) > 1
    """ for table, key in _STAR_KEYS.items())

NOT_NULL_AUDIT = union_all(
    f"""
    SELECT '{table}' AS table_name, column_name, row_count, row_count - filled AS null_count
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {table})
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    WHERE column_name NOT IN {OPTIONAL_COLUMNS}
        AND column_name NOT IN ('update_id', 'load_dts', 'record_source', 'changed_at')
    """
    for table in (
        "customer_updates",
        "address_updates",
        "shipment_updates",
        "shipment_bookings",
    )
)

LENGTH_AUDIT = f"""
SELECT table_name, column_name, max_length, max(len(value))::INT AS longest,
    count(*) FILTER (len(value) > max_length) AS too_long
FROM {TEXT_LIMITS} LEFT JOIN ({FEED_VALUES}) USING (table_name, column_name)
GROUP BY ALL
"""

FACT_RULE_AUDIT = f"""
SELECT shipment_key, 'shipping_cost' AS rule_name, {SHIPPING_COST} AS expected_value
FROM fact_shipments WHERE shipping_cost_usd <> {SHIPPING_COST}
UNION
SELECT shipment_key, 'insurance_cost', {INSURANCE_COST}
FROM fact_shipments WHERE insurance_cost_usd <> {INSURANCE_COST}
UNION
SELECT shipment_key, 'planned_days', {PLANNED_DAYS}
FROM fact_shipments WHERE transit_days_planned <> {PLANNED_DAYS}
UNION
SELECT shipment_key, 'flags', NULL FROM fact_shipments
WHERE [is_return, is_lost, is_damaged] <> [status_key = 8, status_key = 9, status_key = 10]
UNION
SELECT shipment_key, 'delivery', NULL FROM fact_shipments
WHERE list_count([delivery_date_key, transit_days_actual]) <> if(status_key IN (6, 7, 8, 10), 2, 0)
"""

PACKAGE_LIMIT_AUDIT = """
SELECT DISTINCT shipment_key, weight_kg,
    coalesce(weight_kg > package.max_weight_kg, false) AS over_package_weight,
    coalesce(weight_kg > service.max_weight_kg, false) AS over_service_weight,
    coalesce(
        regexp_full_match(max_dimensions_cm, '[0-9]+x[0-9]+x[0-9]+')
        AND list_max(try_cast(string_split(max_dimensions_cm, 'x') AS DOUBLE[])) > max_length_cm,
        false) AS over_service_length
FROM fact_shipments
LEFT JOIN dim_package_type AS package USING (package_type_key)
LEFT JOIN dim_service_type AS service USING (service_type_key)
WHERE over_package_weight OR over_service_weight OR over_service_length
"""

BUSINESS_KEY_COLLISIONS = union_all(
    f"""
    SELECT '{entity}' AS entity, {normalised_key} AS business_key,
        count(DISTINCT {entity}_key) AS key_count, min({entity}_key) AS least_key,
        max({entity}_key) AS greatest_key, count(DISTINCT {raw_key}) AS spellings
    FROM {table} WHERE business_key IS NOT NULL GROUP BY business_key HAVING key_count > 1
    """
    for entity, table, normalised_key, raw_key in [
        (
            "shipment",
            "fact_shipments",
            normalize_key("tracking_number"),
            "tracking_number",
        ),
        ("customer", "dim_customer", normalize_key("customer_id"), "customer_id"),
        ("address", "dim_address", ADDRESS_KEY, "[street_line1, postal_code, country]"),
    ]
)

# DuckDB computes edit distance on bytes, so first map each pair's code points to single bytes.
ADDRESS_NEAR_DUPLICATES = f"""
WITH addresses AS (
    SELECT DISTINCT address_key, {normalize_key("street_line1")} AS line,
        {normalize_key("postal_code")} AS postal_code, {normalize_key("country")} AS country,
        split_part(line, ' ', 1) AS house_number
    FROM dim_address WHERE line IS NOT NULL
), pairs AS (
    SELECT a.address_key AS address_key_a, b.address_key AS address_key_b,
        a.line AS line_a, b.line AS line_b,
        array_to_string(list_distinct(string_split(a.line || b.line, '')), '') AS letters,
        array_to_string([chr(i::INT + 1) FOR i IN range(len(letters))], '') AS bytes
    FROM addresses a JOIN addresses b USING (postal_code, country, house_number)
    WHERE a.address_key < b.address_key
)
SELECT address_key_a, address_key_b,
    levenshtein(translate(line_a, letters, bytes), translate(line_b, letters, bytes))::INT AS edits
FROM pairs WHERE edits IN (1, 2)
"""

LATE_UPDATE_REPORT = f"""
SELECT *, (epoch_us(newest_known) - epoch_us(changed_at)) // 1000000 AS seconds_behind
FROM (
    SELECT *, max(changed_at) OVER (
        PARTITION BY tracking_number ORDER BY load_dts
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS newest_known
    FROM (
        SELECT DISTINCT update_id, {normalize_key("tracking_number")} AS tracking_number,
            record_source, load_dts, changed_at
        FROM shipment_updates
    ) WHERE tracking_number IS NOT NULL
) WHERE changed_at < newest_known
"""

LOAD_CONFLICT_REPORT = f"""
SELECT id AS customer_id, load_dts, count(*) AS row_count,
    count(DISTINCT update_id) AS update_count,
    count(DISTINCT [first_name, last_name, company_name, customer_type, email, phone,
        registration_date::VARCHAR, loyalty_tier]) AS image_count,
    max(update_id) AS last_update_id
FROM (SELECT *, coalesce({normalize_key("customer_id")}, '') AS id FROM customer_updates)
GROUP BY id, load_dts HAVING count(*) > 1 OR id = ''
"""
