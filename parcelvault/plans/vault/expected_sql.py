"""DuckDB SQL queries that define the expected output of the vault jobs."""

from parcelvault.plans.sql_fragments import (
    ADDRESS_FEED,
    ADDRESS_KEY,
    BUSINESS_COLUMNS,
    CALENDAR_COLUMNS,
    COST_COLUMNS,
    CUSTOMER_FEED,
    DETAILS_COLUMNS,
    DISTINCT_FACT,
    PARTY_COLUMNS,
    SHIPMENT_FEED,
    all_not_null,
    normalize_key,
    hash_diff_sql,
    shipments_with_business_key,
    link_hash,
    resolved,
    satellite_versions,
    union_all,
    ties,
)

_FIRST_SEEN_COLUMNS = """
    min(load_dts) AS load_dts,
    first(record_source ORDER BY load_dts, record_source) AS record_source
"""

_MEASURES = """
    ship_date, delivery_date, weight_kg, declared_value_usd, shipping_cost_usd, insurance_cost_usd,
    distance_km, transit_days_planned, transit_days_actual, delivery_attempts,
    is_return, is_damaged, is_lost
"""

# Distinct business keys (aliased as bk) in the star schema, for each hub and the status table.
STAR_KEYS = {
    name: f"(SELECT DISTINCT {key} AS bk FROM {table} WHERE bk IS NOT NULL)"
    for name, table, key in [
        ("hub_shipment", "fact_shipments", normalize_key("tracking_number")),
        ("hub_customer", "dim_customer", normalize_key("customer_id")),
        ("hub_address", "dim_address", ADDRESS_KEY),
        ("hub_carrier", "dim_carrier", normalize_key("carrier_code")),
        ("hub_service_type", "dim_service_type", normalize_key("service_code")),
        ("hub_package_type", "dim_package_type", normalize_key("package_code")),
        ("ref_status", "dim_status", normalize_key("status_code")),
    ]
}

ADDRESS_HASH_KEYS = f"""
SELECT DISTINCT update_id, bk AS address_bk, md5(bk) AS hub_address_hk, load_dts, record_source
FROM {ADDRESS_FEED}
"""

CUSTOMER_HASH_DIFFS = f"""
SELECT DISTINCT update_id, {hash_diff_sql(DETAILS_COLUMNS)} AS details_diff,
    {hash_diff_sql(BUSINESS_COLUMNS)} AS business_diff
FROM customer_updates
"""

SHIPMENT_BUSINESS_KEYS = f"""
SELECT shipment_key, bk AS tracking_number, {PARTY_COLUMNS}, status_code,
    (9 - list_count([bk, {PARTY_COLUMNS}, status_code]))::INT AS unresolved
FROM {resolved(DISTINCT_FACT)}
"""

SHIPMENT_DATES = f"""
SELECT shipment_key, ship_date, delivery_date,
    list_count([ship_date, delivery_date]) < list_count([ship_date_key, delivery_date_key])
        AS has_bad_key
FROM {shipments_with_business_key(DISTINCT_FACT)}
"""

REF_DATE_LOAD = f"""
SELECT {CALENDAR_COLUMNS}, {_FIRST_SEEN_COLUMNS}
FROM (SELECT unnest([ship_date, delivery_date]) AS day, * FROM {SHIPMENT_FEED})
WHERE day NOT BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' GROUP BY day
"""


def _hub_sql(hub: str, key_column: str, feed: str) -> str:
    return f"""
    SELECT md5(bk) AS {hub}_hk, bk AS {key_column}, {_FIRST_SEEN_COLUMNS}
    FROM (
        SELECT bk, load_dts, record_source FROM {feed} WHERE bk IS NOT NULL
        UNION ALL SELECT bk, TIMESTAMP '2026-01-01', 'star' FROM {STAR_KEYS[hub]}
    ) GROUP BY bk
    """


HUB_SHIPMENT_LOAD = _hub_sql("hub_shipment", "tracking_number", SHIPMENT_FEED)

HUB_ADDRESS_LOAD = _hub_sql("hub_address", "address_bk", ADDRESS_FEED)

HUB_CUSTOMER_LOAD = f"""
SELECT md5(bk) AS hub_customer_hk, bk AS customer_id, {_FIRST_SEEN_COLUMNS}
FROM {CUSTOMER_FEED} ANTI JOIN {STAR_KEYS["hub_customer"]} USING (bk)
WHERE bk IS NOT NULL GROUP BY bk
"""

LNK_SHIPMENT_LOAD = f"""
SELECT {link_hash("bk", *PARTY_COLUMNS.split(", "))} AS lnk_shipment_hk, md5(bk) AS hub_shipment_hk,
    md5(sender_id) AS hub_customer_sender_hk, md5(receiver_id) AS hub_customer_receiver_hk,
    md5(carrier_code) AS hub_carrier_hk, md5(service_code) AS hub_service_type_hk,
    md5(package_code) AS hub_package_type_hk, md5(origin_address_bk) AS hub_address_origin_hk,
    md5(dest_address_bk) AS hub_address_dest_hk, {_FIRST_SEEN_COLUMNS}
FROM {resolved("shipment_updates")} WHERE {all_not_null(f"bk, {PARTY_COLUMNS}")} GROUP BY ALL
"""

LNK_CUSTOMER_ADDRESS_LOAD = f"""
SELECT {link_hash("customer", "address")} AS lnk_customer_address_hk,
    md5(customer) AS hub_customer_hk, md5(address) AS hub_address_hk, {_FIRST_SEEN_COLUMNS}
FROM {ties("shipment_updates")} GROUP BY ALL
"""

LNK_CARRIER_SERVICE_LOAD = f"""
SELECT {link_hash("carrier_code", "service_code")} AS lnk_carrier_service_hk,
    md5(carrier_code) AS hub_carrier_hk, md5(service_code) AS hub_service_type_hk, {_FIRST_SEEN_COLUMNS}
FROM {resolved("shipment_updates")} WHERE {all_not_null("carrier_code, service_code")} GROUP BY ALL
"""

LNK_SHIPMENT_STATUS_LOAD = f"""
SELECT {link_hash("bk", "status_code")} AS lnk_shipment_status_hk, md5(bk) AS hub_shipment_hk,
    status_code, {_FIRST_SEEN_COLUMNS}
FROM {resolved("shipment_updates")} WHERE {all_not_null("bk, status_code")} GROUP BY ALL
"""


def _satellite_sql(hub: str, feed: str, payload: str) -> str:
    columns = payload.split(", ")
    return f"""
    SELECT md5(bk) AS {hub}_hk, load_dts, load_end_dts, record_source,
        {hash_diff_sql(columns)} AS hash_diff, {payload}
    FROM {satellite_versions(feed, columns)}
    """


SAT_SHIPMENT_DETAILS_LOAD = _satellite_sql(
    "hub_shipment",
    SHIPMENT_FEED,
    "weight_kg, declared_value_usd, distance_km, transit_days_planned, "
    "is_return, is_damaged, is_lost",
)

SAT_SHIPMENT_FINANCIALS_LOAD = _satellite_sql(
    "hub_shipment", SHIPMENT_FEED, ", ".join(COST_COLUMNS)
)

SAT_SHIPMENT_DELIVERY_LOAD = _satellite_sql(
    "hub_shipment",
    SHIPMENT_FEED,
    "ship_date, delivery_date, transit_days_actual, delivery_attempts",
)

SAT_CUSTOMER_DETAILS_LOAD = _satellite_sql(
    "hub_customer", CUSTOMER_FEED, ", ".join(DETAILS_COLUMNS)
)

SAT_CUSTOMER_BUSINESS_LOAD = _satellite_sql(
    "hub_customer", CUSTOMER_FEED, ", ".join(BUSINESS_COLUMNS)
)

SAT_ADDRESS_DETAILS_LOAD = _satellite_sql(
    "hub_address",
    ADDRESS_FEED,
    "street_line1, street_line2, city, state_province, postal_code, country, address_type, region",
)

SAT_ADDRESS_GEO_LOAD = _satellite_sql(
    "hub_address", ADDRESS_FEED, "latitude, longitude"
)

SAT_SHIPMENT_STATUS_EFF_LOAD = f"""
WITH per_load AS (
    SELECT bk, status_code, status_category, is_terminal, load_dts, record_source,
        coalesce(changed_at, load_dts) AS effective_from
    FROM {resolved("shipment_updates")} WHERE {all_not_null("bk, status_code")}
    QUALIFY row_number() OVER (
        PARTITION BY bk, load_dts ORDER BY effective_from DESC, update_id DESC) = 1
), timely AS (
    SELECT * FROM per_load
    QUALIFY effective_from = max(effective_from) OVER (PARTITION BY bk ORDER BY load_dts)
), opening AS (
    SELECT * FROM timely
    QUALIFY status_code IS DISTINCT FROM lag(status_code) OVER (PARTITION BY bk ORDER BY load_dts)
), closing AS (
    SELECT bk, status_code, status_category, is_terminal, lead(load_dts) OVER loads,
        lead(record_source) OVER loads, effective_from,
        lead(effective_from) OVER loads AS effective_to
    FROM opening WINDOW loads AS (PARTITION BY bk ORDER BY load_dts)
    QUALIFY effective_to IS NOT NULL
)
SELECT {link_hash("bk", "status_code")} AS lnk_shipment_status_hk, bk AS tracking_number,
    status_code, load_dts,
    lead(load_dts) OVER (PARTITION BY bk, status_code ORDER BY load_dts) AS load_end_dts,
    record_source,
    {hash_diff_sql(["status_category", "is_terminal", "effective_from", "effective_to"])}
        AS hash_diff,
    status_category, is_terminal, effective_from, effective_to
FROM (SELECT *, NULL::TIMESTAMP AS effective_to FROM opening UNION ALL SELECT * FROM closing)
"""

_DIMENSION_THEN_FEED = f"""(
    SELECT * FROM {CUSTOMER_FEED}
    UNION ALL BY NAME
    SELECT *, {normalize_key("customer_id")} AS bk, '-infinity'::TIMESTAMP AS load_dts,
        customer_key AS update_id
    FROM dim_customer
)"""

SPLIT_SATELLITES_DELTA = union_all(
    f"""
    SELECT '{name}' AS satellite, bk AS customer_id, load_dts, update_id
    FROM {satellite_versions(_DIMENSION_THEN_FEED, payload)} WHERE isfinite(load_dts)
    """
    for name, payload in [("details", DETAILS_COLUMNS), ("business", BUSINESS_COLUMNS)]
)

# Expected rows of each link and satellite when loaded from the change feeds.
FEED_ROW_QUERIES = {
    "lnk_shipment": LNK_SHIPMENT_LOAD,
    "lnk_customer_address": LNK_CUSTOMER_ADDRESS_LOAD,
    "lnk_carrier_service": LNK_CARRIER_SERVICE_LOAD,
    "lnk_shipment_status": LNK_SHIPMENT_STATUS_LOAD,
    "sat_shipment_details": SAT_SHIPMENT_DETAILS_LOAD,
    "sat_shipment_financials": SAT_SHIPMENT_FINANCIALS_LOAD,
    "sat_shipment_delivery": SAT_SHIPMENT_DELIVERY_LOAD,
    "sat_customer_details": SAT_CUSTOMER_DETAILS_LOAD,
    "sat_customer_business": SAT_CUSTOMER_BUSINESS_LOAD,
    "sat_address_details": SAT_ADDRESS_DETAILS_LOAD,
    "sat_address_geo": SAT_ADDRESS_GEO_LOAD,
    "sat_shipment_status_eff": SAT_SHIPMENT_STATUS_EFF_LOAD,
}

FEED_HUB_QUERIES = {
    hub: f"SELECT md5(bk) AS {hub}_hk, {_FIRST_SEEN_COLUMNS} FROM {feed} WHERE bk NOT NULL GROUP BY bk"
    for hub, feed in [
        ("hub_shipment", SHIPMENT_FEED),
        ("hub_customer", CUSTOMER_FEED),
        ("hub_address", ADDRESS_FEED),
    ]
}

VAULT_FEED_LOAD = union_all(
    f"SELECT '{name}' AS table_name, count(*) AS added_rows FROM ({query})"
    for name, query in (FEED_HUB_QUERIES | FEED_ROW_QUERIES).items()
)

VAULT_SCHEMA_CREATE = """
SELECT table_name, table_name[:3] AS kind, column_count, if(kind = 'sat', 2, 1) AS key_columns,
    CASE kind WHEN 'sat' THEN 1 WHEN 'lnk' THEN column_count - 3 ELSE 0 END AS foreign_key_count,
    0::BIGINT AS row_count
FROM (VALUES
    ('ref_status', 7), ('ref_date', 15), ('hub_shipment', 4), ('hub_customer', 4),
    ('hub_address', 4), ('hub_carrier', 4), ('hub_service_type', 4), ('hub_package_type', 4),
    ('lnk_shipment', 11), ('lnk_customer_address', 5), ('lnk_carrier_service', 5),
    ('lnk_shipment_status', 5), ('sat_shipment_details', 12), ('sat_shipment_financials', 7),
    ('sat_shipment_delivery', 9), ('sat_customer_details', 10), ('sat_customer_business', 8),
    ('sat_address_details', 13), ('sat_address_geo', 7), ('sat_carrier_details', 8),
    ('sat_carrier_operations', 7), ('sat_service_type', 12), ('sat_package_type', 11),
    ('sat_shipment_status_eff', 9)
) AS tables(table_name, column_count)
"""

_SATELLITES_BY_HUB = {
    "hub_shipment": [
        "sat_shipment_details",
        "sat_shipment_financials",
        "sat_shipment_delivery",
    ],
    "hub_customer": ["sat_customer_details", "sat_customer_business"],
    "hub_address": ["sat_address_details", "sat_address_geo"],
    "hub_carrier": ["sat_carrier_details", "sat_carrier_operations"],
    "hub_service_type": ["sat_service_type"],
    "hub_package_type": ["sat_package_type"],
}


def _distinct_fact_keys_sql(columns: str) -> str:
    return f"(SELECT DISTINCT {columns} FROM {resolved('fact_shipments')} WHERE {all_not_null(columns)})"


_MIGRATED_ROWS = {
    **STAR_KEYS,
    **{
        name: STAR_KEYS[hub]
        for hub, names in _SATELLITES_BY_HUB.items()
        for name in names
    },
    "ref_date": "range(1096)",
    "lnk_shipment": _distinct_fact_keys_sql(f"bk, {PARTY_COLUMNS}"),
    "lnk_customer_address": f"(SELECT DISTINCT customer, address FROM {ties('fact_shipments')})",
    "lnk_carrier_service": _distinct_fact_keys_sql("carrier_code, service_code"),
    "lnk_shipment_status": _distinct_fact_keys_sql("bk, status_code"),
    "sat_shipment_status_eff": f"(SELECT DISTINCT bk FROM {_distinct_fact_keys_sql('bk, status_code')})",
}

_UNDATED_SHIPMENTS = f"""(
    SELECT count(*) FILTER (ship_date IS NULL) FROM (
        SELECT ship_date FROM {shipments_with_business_key(DISTINCT_FACT)} WHERE bk IS NOT NULL
        QUALIFY shipment_key = max(shipment_key) OVER (PARTITION BY bk)
    )
)"""

STAR_TO_VAULT = union_all(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, 0::BIGINT AS rerun_rows,
        {_UNDATED_SHIPMENTS if name == "sat_shipment_delivery" else "0::BIGINT"} AS undated_rows
    FROM {subquery}
    """ for name, subquery in _MIGRATED_ROWS.items())

# A star schema that satisfies its own constraints can violate only these two vault constraints.
VAULT_CONSTRAINT_AUDIT = f"""
SELECT 'sat_shipment_delivery' AS table_name, 'ship_date' AS column_name,
    'real_date' AS "constraint", {_UNDATED_SHIPMENTS} AS violations WHERE violations > 0
UNION ALL
SELECT 'hub_address', 'address_bk', 'length', count(*)
FROM {STAR_KEYS["hub_address"]} WHERE len(bk) > 270 HAVING count(*) > 0
"""

VAULT_TO_STAR = f"""
WITH fact AS {resolved(DISTINCT_FACT)},
payloads AS (
    SELECT bk, {_MEASURES} FROM fact QUALIFY shipment_key = max(shipment_key) OVER (PARTITION BY bk)
), statuses AS (
    SELECT bk, arg_max(status_code, shipment_key) AS status_code
    FROM fact WHERE status_code IS NOT NULL GROUP BY bk
)
SELECT bk AS tracking_number, {PARTY_COLUMNS}, status_code, {_MEASURES}
FROM {_distinct_fact_keys_sql(f"bk, {PARTY_COLUMNS}")} JOIN payloads USING (bk) LEFT JOIN statuses USING (bk)
"""

VAULT_STAR_RECONCILIATION = f"""
SELECT shipment_key, tracking_number, CASE
    WHEN bk IS NULL THEN 'no_hub'
    WHEN NOT ({all_not_null(PARTY_COLUMNS)}) THEN 'no_link'
    WHEN status_code IS NULL THEN 'no_status'
    WHEN payload IS DISTINCT FROM arg_max(payload, shipment_key) OVER (PARTITION BY bk)
        THEN 'payload_differs'
    END AS reason
FROM (SELECT *, struct_pack({_MEASURES}) AS payload FROM {resolved(DISTINCT_FACT)})
QUALIFY reason IS NOT NULL
"""

_STAR_PAYLOADS = {
    "sat_shipment_details": "weight_kg, declared_value_usd, distance_km, transit_days_planned, "
    "is_return, is_damaged, is_lost",
    "sat_shipment_financials": ", ".join(COST_COLUMNS),
    "sat_shipment_delivery": "ship_date, delivery_date, transit_days_actual, delivery_attempts",
    "sat_customer_details": ", ".join(DETAILS_COLUMNS),
    "sat_customer_business": ", ".join(BUSINESS_COLUMNS),
    "sat_address_details": "street_line1, street_line2, city, state_province, postal_code, "
    "country, address_type, region",
    "sat_address_geo": "latitude, longitude",
    "sat_carrier_details": "carrier_name, carrier_type, headquarters",
    "sat_carrier_operations": "fleet_size, rating",
    "sat_service_type": "service_name, delivery_speed, max_weight_kg, max_length_cm, "
    "tracking_included, insurance_included, signature_required",
    "sat_package_type": "package_name, category, max_weight_kg, max_dimensions_cm, is_fragile, "
    "requires_cooling",
}

# (business key, source table, surrogate key) used to select each entity's current star row.
_STAR_ROWS = {
    "hub_shipment": ("bk", "fact", "shipment_key"),
    "hub_customer": (normalize_key("customer_id"), "dim_customer", "customer_key"),
    "hub_address": (ADDRESS_KEY, "dim_address", "address_key"),
    "hub_carrier": (normalize_key("carrier_code"), "dim_carrier", "carrier_key"),
    "hub_service_type": (
        normalize_key("service_code"),
        "dim_service_type",
        "service_type_key",
    ),
    "hub_package_type": (
        normalize_key("package_code"),
        "dim_package_type",
        "package_type_key",
    ),
    "ref_status": (normalize_key("status_code"), "dim_status", "status_key"),
    "statuses": ("if(status_code IS NULL, NULL, bk)", "fact", "shipment_key"),
}
_LINK_ROWS = {
    "lnk_shipment": f"bk, {PARTY_COLUMNS}",
    "lnk_customer_address": "unnest([sender_id, receiver_id]) AS customer, "
    "unnest([origin_address_bk, dest_address_bk]) AS address",
    "lnk_carrier_service": "carrier_code, service_code",
    "lnk_shipment_status": "bk, status_code",
}
_HUB_BY_SATELLITE = {
    name: hub for hub, names in _SATELLITES_BY_HUB.items() for name in names
}

# WITH clause that shadows the star schema's table names with CTEs over its later extract.
_WITH_LATER_STAR = "WITH " + ", ".join(
    [
        f"{name} AS (FROM later_{name})"
        for name in ("fact_shipments", "dim_customer", "dim_address")
    ]
    + [f"""dim_{name} AS (
            SELECT {name}_key, unnest(arg_max({name}, member_id)) FROM later_small_dims
            WHERE {all_not_null(f"{name}, {name}_key")} GROUP BY 1
        )""" for name in ("status", "carrier", "service_type", "package_type")]
)


def _build_extract_ctes(prefix: str, with_clause: str) -> list[str]:
    """Build CTEs named ``<prefix>_<name>`` that select one extract's source rows for the vault."""
    queries = {"fact": f"{with_clause} FROM {resolved('fact_shipments')}"}
    for name, (business_key, table, surrogate_key) in _STAR_ROWS.items():
        queries[name] = f"""
            {with_clause} SELECT *, {business_key} AS key FROM {f"{prefix}_fact" if table == "fact" else table}
            WHERE key NOT NULL
            QUALIFY row_number() OVER (PARTITION BY key ORDER BY {surrogate_key} DESC) = 1
        """
    for name, key_columns in _LINK_ROWS.items():
        queries[name] = f"""
            SELECT DISTINCT * FROM (SELECT {key_columns} FROM {prefix}_fact) WHERE COLUMNS(*) NOT NULL
        """
    return [f"{prefix}_{name} AS ({query})" for name, query in queries.items()]


_WITH_BOTH_STARS = "WITH " + ", ".join(
    _build_extract_ctes("old", "") + _build_extract_ctes("new", _WITH_LATER_STAR)
)


def _key_delta_sql(table_name: str, key: str) -> str:
    return f"""
    SELECT '{table_name}', (SELECT count(*) FROM old_{table_name}), count(*), 0
    FROM (SELECT {key} FROM new_{table_name} EXCEPT SELECT {key} FROM old_{table_name})
    """


def _version_delta_sql(
    table_name: str, cte_name: str, payload: str, rows_per_change: int = 1
) -> str:
    is_changed = " OR ".join(
        f"old.{column} IS DISTINCT FROM new.{column}" for column in payload.split(", ")
    )
    change_count = f"count(old.key) FILTER ({is_changed})"
    return f"""
    SELECT '{table_name}', (SELECT count(*) FROM old_{cte_name}),
        count(*) - count(old.key) + {rows_per_change} * {change_count}, {change_count}
    FROM new_{cte_name} AS new LEFT JOIN old_{cte_name} AS old USING (key)
    """


_TABLE_DELTAS = union_all(
    [
        "SELECT 'ref_date', 1096, 365, 0",
        *(_key_delta_sql(name, "key") for name in STAR_KEYS),
        *(_key_delta_sql(name, "*") for name in _LINK_ROWS),
        *(
            _version_delta_sql(name, _HUB_BY_SATELLITE[name], payload)
            for name, payload in _STAR_PAYLOADS.items()
        ),
        _version_delta_sql(
            "sat_shipment_status_eff", "statuses", "status_code", rows_per_change=2
        ),
    ]
)

STAR_SNAPSHOT_DELTA = f"""
{_WITH_BOTH_STARS}
SELECT table_name, added_rows, closed_rows, old_rows + added_rows AS row_count
FROM ({_TABLE_DELTAS}) AS gains(table_name, old_rows, added_rows, closed_rows)
"""

VAULT_PUBLISH = f"""
SELECT publication, table_name, column_count, size AS row_count, size - closed AS distinct_keys,
    if(kind = 'sat', size - closed, NULL) AS open_rows,
    CASE WHEN publication = 2 AND added_rows > 0 THEN TIMESTAMP '2026-04-01'
        WHEN size > 0 THEN TIMESTAMP '2026-01-01' END AS last_load_dts
FROM (
    SELECT *, unnest([1, 2]) AS publication, unnest([row_count - added_rows, row_count]) AS size,
        unnest([0, closed_rows]) AS closed
    FROM ({STAR_SNAPSHOT_DELTA})
) JOIN ({VAULT_SCHEMA_CREATE}) USING (table_name)
"""

VAULT_CHANGE_LOG = _WITH_BOTH_STARS + union_all(f"""
    SELECT '{name}' AS satellite, key AS business_key, TIMESTAMP '2026-04-01' AS load_dts,
        '{column}' AS column_name,
        if(is_number, NULL, was) AS old_text, if(is_number, NULL, now) AS new_text,
        if(is_number, was, NULL)::DOUBLE AS old_number,
        if(is_number, now, NULL)::DOUBLE AS new_number
    FROM (
        SELECT key, old.{column}::VARCHAR AS was, new.{column}::VARCHAR AS now,
            typeof(old.{column}) IN ('INTEGER', 'DOUBLE') AS is_number
        FROM old_{_HUB_BY_SATELLITE[name]} AS old JOIN new_{_HUB_BY_SATELLITE[name]} AS new USING (key)
        WHERE old.{column} IS DISTINCT FROM new.{column}
    )
    """ for name, payload in _STAR_PAYLOADS.items() for column in payload.split(", "))


def _star_as_of_sql(as_of: str, prefixes: list[str]) -> str:
    def union_extracts(name: str) -> str:
        """Union the extracts loaded by ``as_of``, with their load order in the ``load`` column."""
        return union_all(
            f"SELECT *, {n} AS load FROM {prefix}_{name}"
            for n, prefix in enumerate(prefixes)
        )

    def select_latest(name: str) -> str:
        return f"(FROM ({union_extracts(name)}) QUALIFY load = max(load) OVER (PARTITION BY key))"

    return f"""
    SELECT TIMESTAMP '{as_of}' AS as_of, link.bk AS tracking_number, link.sender_id,
        link.receiver_id, statuses.status_code, sender.loyalty_tier AS sender_loyalty_tier,
        receiver.email AS receiver_email, origin.postal_code AS origin_postal_code,
        dest.postal_code AS dest_postal_code, dest.latitude AS dest_latitude,
        carrier_name, fleet_size, service_name, package_name,
        shipment.ship_date, shipment.delivery_date, shipment.weight_kg, shipment.shipping_cost_usd
    FROM (
        FROM (
            SELECT * EXCLUDE (load), min(load) AS seen FROM ({union_extracts("lnk_shipment")}) GROUP BY ALL
        )
        QUALIFY row_number() OVER (PARTITION BY bk ORDER BY seen DESC, [{PARTY_COLUMNS}] DESC) = 1
    ) AS link
    JOIN {select_latest("hub_shipment")} AS shipment ON shipment.key = link.bk
    JOIN {select_latest("statuses")} AS statuses ON statuses.key = link.bk
    JOIN {select_latest("hub_customer")} AS sender ON sender.key = link.sender_id
    JOIN {select_latest("hub_customer")} AS receiver ON receiver.key = link.receiver_id
    JOIN {select_latest("hub_address")} AS origin ON origin.key = link.origin_address_bk
    JOIN {select_latest("hub_address")} AS dest ON dest.key = link.dest_address_bk
    JOIN {select_latest("hub_carrier")} AS carrier ON carrier.key = link.carrier_code
    JOIN {select_latest("hub_service_type")} AS service ON service.key = link.service_code
    JOIN {select_latest("hub_package_type")} AS package ON package.key = link.package_code
    WHERE shipment.ship_date IS NOT NULL
    """


STAR_AS_OF = _WITH_BOTH_STARS + union_all(
    [
        _star_as_of_sql("2026-03-31", ["old"]),
        _star_as_of_sql("2026-04-01", ["old", "new"]),
    ]
)
