"""Data Vault table types. Each derives its physical schema from a short declaration.

Loaders take *staged* rows, which contain the record's normalized ``business_key``, the
``load_dts`` and ``record_source`` of the load, and an ``update_id`` that orders rows with the
same key within a load.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from parcelvault.model.tables import Field, TableSpec, keyed_table, text

BUSINESS_KEY = "business_key"

_RECORD_SOURCE = text("record_source", 100)

_LOAD_METADATA_FIELDS = (
    Field("load_dts", "timestamp_ntz", default="localtimestamp()"),
    _RECORD_SOURCE,
)


def _hash_field(name: str) -> Field:
    return Field(name, "binary", max_length=16)


def _versioned_table(
    name: str, parent: TableSpec, payload: tuple[Field, ...]
) -> TableSpec:
    fields = (
        _hash_field(parent.key),
        Field("load_dts", "timestamp_ntz"),
        Field("load_end_dts", "timestamp_ntz", nullable=True),
        _RECORD_SOURCE,
        _hash_field("hash_diff"),
        *payload,
    )
    parent_fk = parent.referenced_by(parent.key)
    return TableSpec(
        name, fields, (parent.key, "load_dts"), (parent_fk,), "load_end_dts"
    )


@dataclass(frozen=True)
class Reference:
    """A lookup table without hash keys or history. The first field is the natural key."""

    name: str
    fields: tuple[Field, ...]

    @cached_property
    def table(self) -> TableSpec:
        return keyed_table(self.name, *self.fields, *_LOAD_METADATA_FIELDS)


@dataclass(frozen=True)
class Hub:
    """A table with one row per business key, identified by its hash key."""

    name: str
    business_key: Field

    @cached_property
    def table(self) -> TableSpec:
        return keyed_table(
            self.name,
            _hash_field(f"{self.name}_hk"),
            self.business_key,
            *_LOAD_METADATA_FIELDS,
        )


@dataclass(frozen=True)
class LinkMember:
    """A link's foreign key: a hub's hash key or a reference table's natural key.

    ``sources`` names the staged column that holds the member's business key. If one staged row
    yields several key combinations, every member lists one source column per combination.
    """

    column: str
    parent: Hub | Reference
    sources: tuple[str, ...]


@dataclass(frozen=True)
class Link:
    """A table with one row per distinct combination of member keys seen in the source."""

    name: str
    members: tuple[LinkMember, ...]

    @property
    def sources(self) -> list[str]:
        """All staged business key columns that the link reads."""
        return [source for member in self.members for source in member.sources]

    @cached_property
    def table(self) -> TableSpec:
        member_fields = [
            (
                _hash_field(member.column)
                if isinstance(member.parent, Hub)
                else text(member.column, member.parent.fields[0].max_length)
            )
            for member in self.members
        ]
        foreign_keys = [
            member.parent.table.referenced_by(member.column) for member in self.members
        ]
        return keyed_table(
            self.name,
            _hash_field(f"{self.name}_hk"),
            *member_fields,
            *_LOAD_METADATA_FIELDS,
            foreign_keys=foreign_keys,
        )


@dataclass(frozen=True)
class Satellite:
    """The history of a group of hub attributes, versioned by load time."""

    name: str
    hub: Hub
    payload: tuple[Field, ...]

    @cached_property
    def table(self) -> TableSpec:
        return _versioned_table(self.name, self.hub.table, self.payload)


@dataclass(frozen=True)
class EffectivitySatellite:
    """The validity intervals, in business time, of each row of a two-member link.

    The link's first member is the *subject* (the driving key) and the second is its *state*.
    A subject has one state at a time.
    """

    name: str
    link: Link
    attributes: tuple[Field, ...]

    @property
    def subject(self) -> str:
        """The staged column that holds the subject's business key (the driving key)."""
        return self.link.sources[0]

    @property
    def state(self) -> str:
        """The staged column that holds the state's business key."""
        return self.link.sources[1]

    @property
    def payload(self) -> tuple[Field, ...]:
        return (
            *self.attributes,
            Field("effective_from", "timestamp_ntz"),
            Field("effective_to", "timestamp_ntz", nullable=True),
        )

    @cached_property
    def table(self) -> TableSpec:
        return _versioned_table(self.name, self.link.table, self.payload)

    @cached_property
    def event_log(self) -> TableSpec:
        """The spec of the event log, which holds the latest event per driving key and load.

        The satellite stores only state changes. Detecting late events also requires earlier
        events that did not change the state, so the log retains those too.
        """
        fields = (
            Field(self.subject, "string"),
            Field("load_dts", "timestamp_ntz"),
            _RECORD_SOURCE,
            Field("update_id", "bigint"),
            Field("event_time", "timestamp_ntz"),
            Field(self.state, "string"),
            *self.attributes,
            Field("is_late", "boolean"),
        )
        return TableSpec(f"{self.name}_events", fields, (self.subject, "load_dts"))


VaultTable = Reference | Hub | Link | Satellite | EffectivitySatellite
