"""DuckDB reference queries for the expected output of the history jobs."""

from parcelvault.plans.sql_fragments import (
    BUSINESS_COLUMNS,
    COST_COLUMNS,
    CUSTOMER_FEED,
    DETAILS_COLUMNS,
    LATEST_STATUS_EVENTS,
    PARTY_COLUMNS,
    SHIPMENT_FEED,
    STATUS_EVENTS,
    all_not_null,
    latest_row_per_load,
    resolved,
    satellite_versions,
)

_CUSTOMER_VAULT = f"""
    hub AS (
        SELECT bk, min(load_dts) AS load_dts FROM {CUSTOMER_FEED} WHERE bk IS NOT NULL GROUP BY bk
    ),
    details AS {satellite_versions(CUSTOMER_FEED, DETAILS_COLUMNS)},
    business AS {satellite_versions(CUSTOMER_FEED, BUSINESS_COLUMNS)}
"""

CUSTOMER_CURRENT = f"""
WITH {_CUSTOMER_VAULT}
SELECT hub.bk AS customer_id, {", ".join(DETAILS_COLUMNS + BUSINESS_COLUMNS)},
    details.load_dts AS details_since, business.load_dts AS business_since
FROM hub
LEFT JOIN details ON details.bk = hub.bk AND details.load_end_dts IS NULL
LEFT JOIN business ON business.bk = hub.bk AND business.load_end_dts IS NULL
"""

CUSTOMER_POINT_IN_TIME = f"""
WITH {_CUSTOMER_VAULT}
SELECT hub.bk AS customer_id, snapshot_dts, details.load_dts AS details_load_dts,
    business.load_dts AS business_load_dts
FROM hub
JOIN generate_series(TIMESTAMP '2026-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH)
    AS snapshots(snapshot_dts) ON snapshot_dts >= hub.load_dts
ASOF LEFT JOIN details ON details.bk = hub.bk AND snapshot_dts >= details.load_dts
ASOF LEFT JOIN business ON business.bk = hub.bk AND snapshot_dts >= business.load_dts
"""

DIM_CUSTOMER_HISTORY = f"""
WITH {_CUSTOMER_VAULT},
starts AS (SELECT bk, load_dts AS valid_from FROM details UNION SELECT bk, load_dts FROM business)
SELECT starts.bk AS customer_id, valid_from,
    lead(valid_from) OVER (PARTITION BY starts.bk ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current, {", ".join(DETAILS_COLUMNS + BUSINESS_COLUMNS)}
FROM starts
ASOF LEFT JOIN details ON details.bk = starts.bk AND valid_from >= details.load_dts
ASOF LEFT JOIN business ON business.bk = starts.bk AND valid_from >= business.load_dts
"""

SENDER_TIER_AT_SHIPPING = f"""
SELECT shipment_key, first_load_dts, sender_id, loyalty_tier
FROM (
    SELECT shipment_key, load_dts AS first_load_dts, sender_id
    FROM {resolved("shipment_updates")} WHERE shipment_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_key ORDER BY load_dts, update_id) = 1
)
ASOF LEFT JOIN {latest_row_per_load(CUSTOMER_FEED, BUSINESS_COLUMNS)}
    ON sender_id = bk AND first_load_dts >= load_dts
"""

SHIPMENT_CURRENT_LINK = f"""
SELECT bk AS tracking_number, {PARTY_COLUMNS}, load_dts, count(*) OVER shipment AS link_count,
    count(DISTINCT carrier_code) OVER shipment AS carrier_count
FROM (
    SELECT bk, {PARTY_COLUMNS}, min(load_dts) AS load_dts
    FROM {resolved("shipment_updates")} WHERE {all_not_null(f"bk, {PARTY_COLUMNS}")} GROUP BY ALL
)
WINDOW shipment AS (PARTITION BY bk)
QUALIFY row_number() OVER (PARTITION BY bk ORDER BY load_dts DESC, [{PARTY_COLUMNS}] DESC) = 1
"""

FINANCIALS_AS_OF = f"""
SELECT bk AS tracking_number, shipping_cost_usd, insurance_cost_usd, load_dts, load_end_dts
FROM {satellite_versions(SHIPMENT_FEED, COST_COLUMNS)}
WHERE load_dts <= '2026-07-01' AND coalesce(load_end_dts > '2026-07-01', true)
"""

COST_RESTATEMENTS = f"""
WITH totals AS (
    SELECT bk, load_dts, round(shipping_cost_usd::DECIMAL(24, 8), 2)
        + round(insurance_cost_usd::DECIMAL(24, 8), 2) AS total
    FROM {satellite_versions(SHIPMENT_FEED, COST_COLUMNS)}
), changes AS (
    SELECT *, total - lag(total) OVER loads AS change, min(load_dts) OVER loads AS billed_dts
    FROM totals WINDOW loads AS (PARTITION BY bk ORDER BY load_dts)
)
SELECT date_trunc('month', billed_dts)::DATE AS billed_month,
    date_trunc('month', load_dts)::DATE AS restated_month,
    count(*) AS restatements, count(DISTINCT bk) AS shipments,
    sum(if(change > 0, change, 0))::DECIMAL(18, 2) AS raised_usd,
    sum(if(change < 0, -change, 0))::DECIMAL(18, 2) AS lowered_usd
FROM changes WHERE load_dts > billed_dts GROUP BY ALL
"""

STATUS_INTERVALS = f"""
SELECT bk AS tracking_number, (row_number() OVER events)::INT AS step, status_key, status_code,
    status_category, is_terminal, event_time AS effective_from,
    lead(event_time) OVER events AS effective_to
FROM (
    SELECT * FROM {STATUS_EVENTS}
    QUALIFY status_key IS DISTINCT FROM
        lag(status_key) OVER (PARTITION BY bk ORDER BY event_time, update_id)
)
WINDOW events AS (PARTITION BY bk ORDER BY event_time, update_id)
"""

STATUS_TRANSITIONS = f"""
WITH runs AS ({STATUS_INTERVALS}), stays AS (
    SELECT a.tracking_number, a.status_code AS from_status, b.status_code AS to_status,
        (epoch_us(a.effective_to) - epoch_us(a.effective_from)) / 3.6e9 AS hours
    FROM runs a JOIN runs b ON a.tracking_number = b.tracking_number AND b.step = a.step + 1
)
SELECT from_status, to_status, count(*) AS transitions,
    count(DISTINCT tracking_number) AS shipments, avg(hours) AS mean_hours,
    median(hours) AS median_hours, max(hours) AS max_hours
FROM stays GROUP BY ALL
"""

DAILY_STATUS_BACKLOG = f"""
SELECT midnight::DATE AS snapshot_date, status.status_key, status.status_code,
    count(run.step) AS shipments
FROM (
    SELECT *, unnest(generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY))
        AS midnight
    FROM dim_status WHERE NOT is_terminal
) AS status
LEFT JOIN ({STATUS_INTERVALS}) AS run ON run.status_key = status.status_key
    AND effective_from <= midnight AND coalesce(effective_to, 'infinity') > midnight
GROUP BY ALL
"""

STATUS_AS_OF_BITEMPORAL = f"""
SELECT bk AS tracking_number,
    last(status_code ORDER BY event_time, update_id) FILTER (load_dts <= '2026-07-01')
        AS status_known_then,
    last(status_code ORDER BY event_time, update_id) AS status_known_now,
    status_known_then IS DISTINCT FROM status_known_now AS was_revised
FROM {STATUS_EVENTS} WHERE event_time <= '2026-07-01' GROUP BY bk
"""

OVERDUE_SHIPMENTS = f"""
SELECT bk AS tracking_number, status_code, carrier_key,
    ship_date + transit_days_planned AS due_date, (report_day - due_date)::INT AS days_overdue
FROM (
    SELECT *, (SELECT max(load_dts)::DATE FROM shipment_updates) AS report_day
    FROM {LATEST_STATUS_EVENTS}
) WHERE NOT is_terminal AND due_date < report_day
"""
