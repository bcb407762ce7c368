"""Jobs that load and maintain the star schema from bookings, manifests and change feeds."""

from parcelvault.plans.star.bookings import (
    date_dimension,
    shipment_pricing,
    shipment_register,
    star_load,
)
from parcelvault.plans.star.feed_gate import feed_validation
from parcelvault.plans.star.manifests import manifest_ingest, manifest_key_lookup
from parcelvault.plans.star.upserts import dim_customer_upsert, fact_shipments_upsert

JOBS = (
    date_dimension,
    shipment_pricing,
    star_load,
    shipment_register,
    manifest_ingest,
    manifest_key_lookup,
    feed_validation,
    fact_shipments_upsert,
    dim_customer_upsert,
)
