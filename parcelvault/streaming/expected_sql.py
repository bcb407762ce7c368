"""DuckDB reference queries for the expected output of each stream after it has caught up."""

from parcelvault.plans.sql_fragments import (
    BUSINESS_COLUMNS,
    VALIDATED_MANIFEST_LINES,
    CUSTOMER_FEED,
    LATEST_STATUS_EVENTS,
    SHIPMENT_FEED,
    is_orphan,
    shipments_with_business_key,
    satellite_versions,
    ties,
)

# The expected load metadata assumes the feed arrives in a single batch or in load time order.
STREAM_HUB_SHIPMENT = f"""
SELECT md5(bk) AS hub_shipment_hk, bk AS tracking_number, load_dts, record_source
FROM {SHIPMENT_FEED} ANTI JOIN {shipments_with_business_key("fact_shipments")} USING (bk)
WHERE bk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bk ORDER BY load_dts, record_source) = 1
"""

STREAM_CUSTOMER_ADDRESS_LINK = f"""
SELECT customer AS customer_id, address AS address_bk, min(load_dts) AS first_seen,
    max(load_dts) AS last_seen
FROM {ties("shipment_updates")} GROUP BY ALL
"""

STREAM_CUSTOMER_SATELLITE = f"""
SELECT bk AS customer_id, load_dts, load_end_dts, record_source, {", ".join(BUSINESS_COLUMNS)}
FROM {satellite_versions(CUSTOMER_FEED, BUSINESS_COLUMNS)}
"""

STREAM_CURRENT_STATUS = f"""
SELECT bk AS tracking_number, status_code, is_terminal, event_time AS status_at, update_id
FROM {LATEST_STATUS_EVENTS}
"""

STREAM_STATUS_COUNTS = """
SELECT coalesce(changed_at, load_dts)::DATE AS event_date, coalesce(carrier_key, -1) AS carrier_key,
    coalesce(status_key, -1) AS status_key, count(DISTINCT update_id) AS updates,
    count(DISTINCT update_id) FILTER (load_dts::DATE > changed_at::DATE) AS loaded_later
FROM shipment_updates GROUP BY ALL
"""

STREAM_ORPHAN_MONITOR = f"""
SELECT load_dts::DATE AS load_date, record_source, count(*) AS row_count,
    count(*) FILTER (address) AS orphan_addresses, count(*) FILTER (customer) AS orphan_customers,
    count(*) FILTER (code) AS orphan_codes,
    count(*) FILTER (address OR customer OR code) AS orphan_rows
FROM (
    SELECT *, {is_orphan("origin_address_key")} OR {is_orphan("dest_address_key")} AS address,
        {is_orphan("sender_customer_key")} OR {is_orphan("receiver_customer_key")} AS customer,
        {is_orphan("carrier_key")} OR {is_orphan("service_type_key")}
            OR {is_orphan("package_type_key")} OR {is_orphan("status_key")} AS code
    FROM shipment_updates
) GROUP BY ALL
"""

STREAM_MANIFEST_INTAKE = f"""
SELECT file_name, count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict NOT IN ('accepted', 'skipped')) AS rejected,
    count(*) FILTER (verdict = 'skipped') AS skipped,
    sum(if(verdict = 'accepted', f[7], '0')::DOUBLE) AS weight_kg, max(load_dts) AS last_load_dts
FROM {VALIDATED_MANIFEST_LINES} GROUP BY file_name
"""
