"""Analytics jobs on the star schema: reports, customer graph analysis and predictive models."""

from parcelvault.plans.analytics.networks import (
    customer_flow_rank,
    customer_same_as_groups,
    shared_address_groups,
)
from parcelvault.plans.analytics.predictions import (
    late_delivery_model,
    transit_days_model,
)
from parcelvault.plans.analytics.reports import (
    carrier_scorecard,
    customer_activity,
    daily_shipment_trend,
    lane_volumes,
    revenue_cube,
    top_senders_by_region,
)
from parcelvault.plans.analytics.segments import sender_segments

JOBS = (
    revenue_cube,
    carrier_scorecard,
    lane_volumes,
    daily_shipment_trend,
    customer_activity,
    top_senders_by_region,
    customer_same_as_groups,
    shared_address_groups,
    customer_flow_rank,
    late_delivery_model,
    transit_days_model,
    sender_segments,
)
