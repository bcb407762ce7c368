"""Sources of hubs, links and satellites for the history jobs: a stored vault or the input feeds."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.model.vault import get_entities_for_tables
from parcelvault.model.vault_types import BUSINESS_KEY, Hub, Link, Satellite, VaultTable
from parcelvault.operators.hot_keys import HotKeys
from parcelvault.operators.hubs_links import build_hub_rows
from parcelvault.operators.joins import lookup
from parcelvault.operators.satellites import (
    filter_complete_rows,
    build_version_timeline,
    versions,
)
from parcelvault.operators.timeline import Timeline
from parcelvault.plans.staging import stage_link_keys, stage_feed
from parcelvault.plans.vault.migration import vault_exists
from parcelvault.plans.vault.reading import hub_keys, link_with_keys, stored_versions
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StoredHistory:
    """History source that reads the tables of a stored vault."""

    vault: Warehouse

    def hub(self, hub: Hub) -> DataFrame:
        """Read the hub table."""
        return self.vault.table(hub.table).read()

    def link(self, link: Link) -> DataFrame:
        """Return each combination of business keys with its earliest ``load_dts``."""
        return link_with_keys(self.vault, link).select(*link.sources, "load_dts")

    def versions(self, satellite: Satellite, since: date | None = None) -> DataFrame:
        """Return satellite versions with their business keys.

        Versions that ended before ``since`` may be omitted.
        """
        versions_df = stored_versions(self.vault, satellite, since)
        hub = satellite.hub
        return lookup(versions_df, hub_keys(self.vault, hub), hub.table.key)

    def timeline(self, satellite: Satellite) -> Timeline:
        """Return satellite versions as a timeline partitioned by a single key column."""
        versions_df = stored_versions(self.vault, satellite)
        return Timeline.of(versions_df, [satellite.hub.table.key], ["load_dts"])

    def hot_keys(self, hub: Hub) -> HotKeys | None:
        """Return the hub's hot business keys, or None if scanning the versions is just as cheap."""
        return None


@dataclass(frozen=True)
class FeedHistory:
    """History source computed from the feeds without writing a vault.

    Equivalent to ``StoredHistory`` after a single full load of the feeds.
    """

    inputs: Inputs

    def hub(self, hub: Hub) -> DataFrame:
        return build_hub_rows(self._feed_of(hub), hub)

    def link(self, link: Link) -> DataFrame:
        staged_df = stage_link_keys(self._feed_of(link), self.inputs, link)
        complete_df = staged_df.dropna(subset=link.sources)
        return complete_df.groupBy(link.sources).agg(
            F.min("load_dts").alias("load_dts")
        )

    def versions(self, satellite: Satellite, since: date | None = None) -> DataFrame:
        return versions(
            filter_complete_rows(self._feed_of(satellite), satellite), satellite
        )

    def timeline(self, satellite: Satellite) -> Timeline:
        return build_version_timeline(
            filter_complete_rows(self._feed_of(satellite), satellite), satellite
        )

    def hot_keys(self, hub: Hub) -> HotKeys | None:
        return HotKeys.of(self._feed_of(hub), [BUSINESS_KEY])

    def _feed_of(self, table: VaultTable) -> DataFrame:
        (entity,) = get_entities_for_tables([table])
        return stage_feed(self.inputs, entity)


History = StoredHistory | FeedHistory


def resolve_history_source(
    spark: SparkSession, data_dir: str, vault: str | None
) -> History:
    """Return a history source for ``vault`` if given, otherwise for the feeds in ``data_dir``."""
    if vault is None:
        return FeedHistory(Inputs(spark, data_dir))
    if not vault_exists(warehouse := Warehouse(spark, vault)):
        raise FileNotFoundError(f"No vault in {vault}")
    return StoredHistory(warehouse)
