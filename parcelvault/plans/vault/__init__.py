"""Jobs that create the Data Vault, load it from the star schema and feeds, and rebuild the star."""

from parcelvault.plans.vault.hubs_links import (
    hub_address_load,
    hub_customer_load,
    hub_shipment_load,
    lnk_carrier_service_load,
    lnk_customer_address_load,
    lnk_shipment_load,
    lnk_shipment_status_load,
    ref_date_load,
)
from parcelvault.plans.vault.incremental import vault_feed_load
from parcelvault.plans.vault.integrity import vault_constraint_audit
from parcelvault.plans.vault.marts import vault_star_reconciliation, vault_to_star
from parcelvault.plans.vault.migration import star_to_vault, vault_schema_create
from parcelvault.plans.vault.publishing import vault_publish
from parcelvault.plans.vault.satellites import (
    sat_address_details_load,
    sat_address_geo_load,
    sat_customer_business_load,
    sat_customer_details_load,
    sat_shipment_delivery_load,
    sat_shipment_details_load,
    sat_shipment_financials_load,
    sat_shipment_status_eff_load,
    split_satellites_delta,
)
from parcelvault.plans.vault.staged_keys import (
    address_hash_keys,
    customer_hash_diffs,
    shipment_business_keys,
    shipment_dates,
)

JOBS = (
    vault_schema_create,
    star_to_vault,
    vault_feed_load,
    vault_publish,
    vault_constraint_audit,
    vault_to_star,
    vault_star_reconciliation,
    address_hash_keys,
    customer_hash_diffs,
    shipment_business_keys,
    shipment_dates,
    ref_date_load,
    hub_shipment_load,
    hub_customer_load,
    hub_address_load,
    lnk_shipment_load,
    lnk_customer_address_load,
    lnk_carrier_service_load,
    lnk_shipment_status_load,
    sat_shipment_details_load,
    sat_shipment_financials_load,
    sat_shipment_delivery_load,
    sat_customer_details_load,
    sat_customer_business_load,
    sat_address_details_load,
    sat_address_geo_load,
    sat_shipment_status_eff_load,
    split_satellites_delta,
)
