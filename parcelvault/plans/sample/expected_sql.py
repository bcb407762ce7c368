"""Reference DuckDB SQL for the sample build report. Generated values cannot be reproduced in SQL."""

SAMPLE_STAR_BUILD = """
SELECT table_name, row_count::BIGINT AS row_count, 0::BIGINT AS orphan_count
FROM (VALUES
    ('dim_date', 1096), ('dim_status', 12), ('dim_carrier', 10),
    ('dim_service_type', 10), ('dim_package_type', 10),
    ('dim_address', (SELECT count(DISTINCT address_key) FROM dim_address)),
    ('dim_customer', (SELECT count(DISTINCT customer_key) FROM dim_customer)),
    ('fact_shipments', (SELECT count(DISTINCT shipment_key) FROM fact_shipments))
) AS counts(table_name, row_count)
"""
