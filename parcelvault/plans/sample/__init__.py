"""Deterministic sample data of any size, for demos and load tests."""

from parcelvault.plans.sample.assignments import shipment_buckets, shipment_status_draws
from parcelvault.plans.sample.build import sample_star_build
from parcelvault.plans.sample.dimensions import (
    sample_address_dimension,
    sample_customer_dimension,
)
from parcelvault.plans.sample.shipments import (
    sample_delivery_outcome,
    sample_shipment_base,
    sample_shipment_fact,
)

JOBS = (
    sample_star_build,
    sample_address_dimension,
    sample_customer_dimension,
    sample_shipment_base,
    sample_delivery_outcome,
    sample_shipment_fact,
    shipment_buckets,
    shipment_status_draws,
)
