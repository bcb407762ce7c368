"""Test sketches against exact counts, and models against held-out shipments."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from parcelvault.model.star import FACT_SHIPMENTS
from parcelvault.plans import analytics
from tests.support import append_input_file, collect_sorted


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_late_delivery_model_handles_high_cardinality_carrier_key(spark, tmp_path):
    common_fields = {
        "service_type_key": 1,
        "distance_km": 50.0,
        "transit_days_planned": 2,
    }
    shipments = (
        common_fields
        | {"shipment_key": n, "carrier_key": n % 400, "transit_days_actual": 2 + n % 2}
        | {"ship_date_key": 20240105 if n < 2000 else 20250105}
        for n in range(4000)
    )
    append_input_file(tmp_path, FACT_SHIPMENTS, shipments)
    predictions_pdf = analytics.late_delivery_model(spark, str(tmp_path)).toPandas()
    assert roc_auc(predictions_pdf.late_probability, predictions_pdf.is_late) >= 0.99


@pytest.mark.parametrize("count", [0, 1, 3])
def test_segmentation_handles_fewer_senders_than_segments(spark, tmp_path, count):
    measures = {"shipping_cost_usd": -1.0}
    rows = (
        measures | {"shipment_key": n, "sender_customer_key": n, "distance_km": 10.0**n}
        for n in range(count)
    )
    append_input_file(tmp_path, FACT_SHIPMENTS, rows)
    segments = [
        row[-1]
        for row in collect_sorted(analytics.sender_segments(spark, str(tmp_path)))
    ]
    assert sorted(segments) == list(range(count))
