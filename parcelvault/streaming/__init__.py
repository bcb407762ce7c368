"""Structured Streaming jobs that consume the feeds as file streams.

State is kept in warehouse tables rather than in Spark's state store. The jobs accept arbitrarily
late data, so a watermark could not bound their state, and tables can be shared with batch loads.
"""

from parcelvault.streaming.manifests import stream_manifest_intake
from parcelvault.streaming.monitors import (
    stream_current_status,
    stream_orphan_monitor,
    stream_status_counts,
)
from parcelvault.streaming.vault import (
    stream_customer_address_link,
    stream_customer_satellite,
    stream_hub_shipment,
)

JOBS = (
    stream_hub_shipment,
    stream_customer_address_link,
    stream_customer_satellite,
    stream_current_status,
    stream_status_counts,
    stream_orphan_monitor,
    stream_manifest_intake,
)
