"""Tests for the side outputs and rerun behaviour of the star schema load jobs."""

import pytest

from parcelvault.model import feeds
from parcelvault.model.feeds import SHIPMENT_UPDATES
from parcelvault.model.star import FACT_SHIPMENTS
from parcelvault.model.tables import Field, keyed_table
from parcelvault.plans import star
from parcelvault.sources.schema import SchemaMismatchError
from tests.support import append_input_file


@pytest.mark.parametrize(
    "fields",
    [
        SHIPMENT_UPDATES.fields[:-1],
        (*SHIPMENT_UPDATES.fields[:-1], Field("is_lost", "string")),
        (*SHIPMENT_UPDATES.fields, Field("colour", "string")),
    ],
    ids=["column lacking", "other type", "column too many"],
)
def test_feed_schema_mismatch_raises_before_any_write(spark, tmp_path, fields):
    mismatched_feed = keyed_table(SHIPMENT_UPDATES.name, *fields)
    for feed in (feeds.CUSTOMER_UPDATES, feeds.ADDRESS_UPDATES, mismatched_feed):
        append_input_file(tmp_path, feed, [])
    with pytest.raises(SchemaMismatchError, match="shipment_updates"):
        star.feed_validation(spark, str(tmp_path), str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()
