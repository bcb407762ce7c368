"""Temporal queries: current state, point-in-time state and change history."""

from parcelvault.plans.history.customers import (
    customer_current,
    customer_point_in_time,
    dim_customer_history,
    sender_tier_at_shipping,
)
from parcelvault.plans.history.shipments import (
    cost_restatements,
    financials_as_of,
    shipment_current_link,
)
from parcelvault.plans.history.statuses import (
    daily_status_backlog,
    overdue_shipments,
    status_as_of_bitemporal,
    status_intervals,
    status_transitions,
)

JOBS = (
    customer_current,
    customer_point_in_time,
    dim_customer_history,
    sender_tier_at_shipping,
    shipment_current_link,
    financials_as_of,
    cost_restatements,
    status_intervals,
    status_as_of_bitemporal,
    status_transitions,
    daily_status_backlog,
    overdue_shipments,
)
