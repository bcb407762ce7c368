"""DuckDB reference queries that define the expected output of the reports."""

from parcelvault.plans.sql_fragments import (
    CALENDAR,
    CUSTOMER_KEYS,
    DISTINCT_FACT,
    shipments_with_business_key,
    resolved,
)

REVENUE_CUBE = f"""
SELECT coalesce(month, 'all') AS ship_month, coalesce(carrier, 'all') AS carrier_code,
    coalesce(service, 'all') AS service_code, count(*) AS shipments, sum(weight_kg) AS weight_kg,
    sum(shipping_cost_usd + insurance_cost_usd) AS revenue_usd
FROM (
    SELECT *, coalesce(strftime(ship_date, '%Y-%m'), 'unknown') AS month,
        coalesce(upper(trim(carrier_code, ' ')), 'unknown') AS carrier,
        coalesce(upper(trim(service_code, ' ')), 'unknown') AS service
    FROM {shipments_with_business_key(DISTINCT_FACT)}
    LEFT JOIN dim_carrier USING (carrier_key) LEFT JOIN dim_service_type USING (service_type_key)
)
GROUP BY CUBE (month, carrier, service) HAVING count(*) > 0
"""

CARRIER_SCORECARD = f"""
SELECT carrier_key, service_type_key, carrier_name, service_name, count(*) AS shipments,
    count(transit_days_actual) AS arrived,
    count(*) FILTER (transit_days_actual <= transit_days_planned) / nullif(arrived, 0)
        AS on_time_rate,
    avg(transit_days_actual) AS mean_transit_days,
    count(transit_days_actual) FILTER (delivery_attempts = 1) / nullif(arrived, 0)
        AS first_attempt_rate,
    count(*) FILTER (is_return) / shipments AS return_rate,
    count(*) FILTER (is_damaged) / shipments AS damage_rate,
    count(*) FILTER (is_lost) / shipments AS loss_rate
FROM {DISTINCT_FACT}
LEFT JOIN dim_carrier USING (carrier_key) LEFT JOIN dim_service_type USING (service_type_key)
GROUP BY carrier_key, service_type_key, carrier_name, service_name
"""

LANE_VOLUMES = f"""
WITH addresses AS (SELECT DISTINCT * FROM dim_address), lanes AS (
    SELECT origin.state_province AS origin_state, origin.city AS origin_city,
        dest.state_province AS dest_state, dest.city AS dest_city, count(*) AS shipments,
        count(DISTINCT sender_customer_key) AS senders, sum(weight_kg) AS weight_kg,
        sum(shipping_cost_usd) AS shipping_cost_usd, avg(distance_km) AS mean_distance_km
    FROM {DISTINCT_FACT}
    JOIN addresses AS origin ON origin.address_key = origin_address_key
    JOIN addresses AS dest ON dest.address_key = dest_address_key
    GROUP BY ALL
)
SELECT *, shipments / sum(shipments) OVER (PARTITION BY origin_state, origin_city) AS origin_share
FROM lanes
"""

DAILY_SHIPMENT_TREND = f"""
WITH fact AS {DISTINCT_FACT}, daily AS (
    SELECT carrier_key, full_date,
        (SELECT count(*) FROM fact
            WHERE fact.carrier_key = carrier.carrier_key AND ship_date_key = date_key) AS shipped,
        (SELECT count(*) FROM fact
            WHERE fact.carrier_key = carrier.carrier_key AND delivery_date_key = date_key)
            AS arrived
    FROM (
        SELECT carrier_key, unnest((SELECT list(date_key) FROM {CALENDAR})) AS date_key
        FROM dim_carrier
    ) AS carrier JOIN {CALENDAR} USING (date_key)
)
SELECT *,
    (sum(shipped) OVER (PARTITION BY carrier_key ORDER BY full_date
        RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS shipped_7_days,
    (sum(shipped) OVER (PARTITION BY carrier_key, year(full_date) ORDER BY full_date))::BIGINT
        AS shipped_year_to_date
FROM daily
"""

CUSTOMER_ACTIVITY = f"""
WITH fact AS {resolved(DISTINCT_FACT)}, sending AS (
    SELECT sender_id AS bk, count(*) AS sent, count(DISTINCT receiver_id) AS receivers,
        sum(shipping_cost_usd + insurance_cost_usd) AS spend,
        min(ship_date) FILTER (year(ship_date) BETWEEN 2023 AND 2025) AS first_ship_date,
        max(ship_date) FILTER (year(ship_date) BETWEEN 2023 AND 2025) AS last_ship_date
    FROM fact GROUP BY sender_id
), receiving AS (SELECT receiver_id AS bk, count(*) AS received FROM fact GROUP BY receiver_id)
SELECT DISTINCT bk AS customer_id, coalesce(sent, 0) AS sent, coalesce(received, 0) AS received,
    coalesce(receivers, 0) AS receivers, coalesce(spend, 0) AS spend_usd,
    first_ship_date, last_ship_date
FROM {CUSTOMER_KEYS} LEFT JOIN sending USING (bk) LEFT JOIN receiving USING (bk)
WHERE bk IS NOT NULL
"""

TOP_SENDERS_BY_REGION = f"""
SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY spend_usd DESC, sender_id))::INT AS position,
    sender_id AS customer_id, shipments, spend_usd
FROM (
    SELECT region, sender_id, count(*) AS shipments,
        sum(round(shipping_cost_usd::DECIMAL(24, 8), 2))::DECIMAL(18, 2) AS spend_usd
    FROM {resolved(DISTINCT_FACT)}
    JOIN (SELECT DISTINCT address_key, region FROM dim_address) ON address_key = origin_address_key
    WHERE sender_id IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 10
"""
