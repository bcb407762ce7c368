"""DuckDB SQL queries that define the expected output of the star schema jobs."""

from parcelvault.plans.sql_fragments import (
    CALENDAR_COLUMNS,
    VALIDATED_MANIFEST_LINES,
    CUSTOMER_FEED,
    CUSTOMER_KEYS,
    FEED_VALUES,
    INSURANCE_COST,
    OPTIONAL_COLUMNS,
    PLANNED_DAYS,
    SHIPPING_COST,
    TEXT_LIMITS,
    normalize_key,
)

_FACT_CONSTRAINTS_PREDICATE = """
    COLUMNS(* EXCLUDE (delivery_date_key, declared_value_usd, transit_days_actual)) IS NOT NULL
    AND len(tracking_number) <= 30
"""

DATE_DIMENSION = f"""
WITH dates AS (
    SELECT unnest([ship_date, status_date]) AS day FROM shipment_bookings
    UNION ALL VALUES (DATE '2023-01-01'), (DATE '2025-12-31')
)
SELECT {CALENDAR_COLUMNS}
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM dates)
"""

SHIPMENT_PRICING = f"""
SELECT DISTINCT shipment_key, {SHIPPING_COST} AS shipping_cost_usd,
    {INSURANCE_COST} AS insurance_cost_usd, {PLANNED_DAYS} AS transit_days_planned
FROM shipment_bookings
"""

STAR_LOAD = f"""
SELECT DISTINCT * FROM (
    SELECT shipment_key, tracking_number, strftime(ship_date, '%Y%m%d')::INT AS ship_date_key,
        strftime(arrival, '%Y%m%d')::INT AS delivery_date_key,
        origin_address_key, dest_address_key, sender_customer_key, receiver_customer_key,
        carrier_key, service_type_key, package_type_key, status_key, weight_kg, declared_value_usd,
        {SHIPPING_COST} AS shipping_cost_usd, {INSURANCE_COST} AS insurance_cost_usd, distance_km,
        {PLANNED_DAYS} AS transit_days_planned, (arrival - ship_date)::INT AS transit_days_actual,
        delivery_attempts,
        status_key = 8 AS is_return, status_key = 10 AS is_damaged, status_key = 9 AS is_lost
    FROM (
        SELECT *, if(status_key IN (6, 7, 8, 10), status_date, NULL) AS arrival
        FROM shipment_bookings
    )
) WHERE {_FACT_CONSTRAINTS_PREDICATE}
"""

SHIPMENT_REGISTER = """
SELECT shipment_key, tracking_number, weight_kg, insurance_cost_usd, delivery_attempts,
    is_return, is_damaged, is_lost
FROM fact_shipments
UNION ALL
SELECT shipment_key, tracking_number, weight_kg, 0, delivery_attempts, false, false, false
FROM shipment_bookings
"""

MANIFEST_INGEST = f"""
SELECT line_id, file_name, good[1] AS tracking_number, good[2]::DATE AS ship_date,
    good[3] AS sender_id, good[4] AS receiver_id, good[5] AS carrier_code, good[6] AS service_code,
    good[7]::DOUBLE AS weight_kg, good[8]::DOUBLE AS declared_value_usd,
    good[9]::DOUBLE AS distance_km, nullif(verdict, 'accepted') AS reject_reason
FROM (SELECT *, if(verdict = 'accepted', f, NULL) AS good FROM {VALIDATED_MANIFEST_LINES})
WHERE verdict <> 'skipped'
"""

_MANIFEST_KEYS = f"""
SELECT line_id, upper(tracking_number) AS tracking_number,
    strftime(ship_date, '%Y%m%d')::INT AS ship_date_key,
    (SELECT max(customer_key) FROM {CUSTOMER_KEYS} WHERE bk = upper(sender_id))
        AS sender_customer_key,
    (SELECT max(customer_key) FROM {CUSTOMER_KEYS} WHERE bk = upper(receiver_id))
        AS receiver_customer_key,
    (SELECT max(d.carrier_key) FROM dim_carrier d
        WHERE {normalize_key("d.carrier_code")} = upper(line.carrier_code)) AS carrier_key,
    (SELECT max(d.service_type_key) FROM dim_service_type d
        WHERE {normalize_key("d.service_code")} = upper(line.service_code)) AS service_type_key
FROM ({MANIFEST_INGEST}) AS line WHERE reject_reason IS NULL
"""

MANIFEST_KEY_LOOKUP = f"""
SELECT *, sender_customer_key IS NOT NULL AND receiver_customer_key IS NOT NULL
    AND carrier_key IS NOT NULL AND service_type_key IS NOT NULL AS is_complete
FROM ({_MANIFEST_KEYS})
"""

FEED_VALIDATION = f"""
SELECT table_name AS feed, row_id AS update_id,
    coalesce(string_agg(DISTINCT column_name, ',' ORDER BY column_name)
        FILTER (value IS NULL AND column_name NOT IN {OPTIONAL_COLUMNS}), '') AS null_columns,
    coalesce(string_agg(DISTINCT column_name, ',' ORDER BY column_name)
        FILTER (len(value) > max_length), '') AS long_columns
FROM ({FEED_VALUES}) LEFT JOIN {TEXT_LIMITS} USING (table_name, column_name)
GROUP BY ALL HAVING null_columns <> '' OR long_columns <> ''
"""

FACT_SHIPMENTS_UPSERT = f"""
WITH accepted AS (
    SELECT * FROM (
        SELECT * REPLACE (coalesce(changed_at, load_dts) AS changed_at) FROM shipment_updates
    ) WHERE {_FACT_CONSTRAINTS_PREDICATE}
)
SELECT * EXCLUDE (update_id, load_dts, record_source, changed_at) FROM accepted
QUALIFY row_number() OVER (PARTITION BY shipment_key ORDER BY changed_at DESC, update_id DESC) = 1
UNION
SELECT * FROM fact_shipments ANTI JOIN accepted USING (shipment_key)
"""

DIM_CUSTOMER_UPSERT = f"""
WITH stored AS (SELECT DISTINCT *, {normalize_key("customer_id")} AS bk FROM dim_customer),
winners AS (
    SELECT * EXCLUDE (update_id, load_dts, record_source, changed_at, customer_id)
    FROM {CUSTOMER_FEED}
    WHERE COLUMNS(* EXCLUDE (changed_at, company_name, email, phone)) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bk ORDER BY coalesce(changed_at, load_dts) DESC, update_id DESC) = 1
)
SELECT * EXCLUDE (bk), 'keep' AS action FROM stored ANTI JOIN winners USING (bk)
UNION ALL
SELECT customer_key, customer_id, winners.* EXCLUDE (bk), 'update'
FROM stored JOIN winners USING (bk)
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM stored) + row_number() OVER (ORDER BY bk),
    bk, * EXCLUDE (bk), 'insert'
FROM winners ANTI JOIN stored USING (bk)
"""
