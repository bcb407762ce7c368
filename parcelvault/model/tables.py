"""Table schema definitions: columns, types, lengths, defaults and keys.

Parquet enforces none of the constraints. Loaders and audits read them from these definitions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column definition. ``type`` is a Spark SQL type and ``default`` a Spark SQL expression."""

    name: str
    type: str
    nullable: bool = False
    max_length: int | None = None
    default: str | None = None


def text(name: str, max_length: int, nullable: bool = False) -> Field:
    """Define a string column of at most ``max_length`` code points."""
    return Field(name, "string", nullable, max_length)


def names(fields: Iterable[Field]) -> list[str]:
    """Return the field names in order."""
    return [field.name for field in fields]


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``column`` is null or exists in ``parent_column`` of table ``parent``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its name, columns in storage order, and keys.

    ``retired_at`` names the column holding the time after which no new batch can affect a row. A
    null value means the row is still active. Large tables are laid out by this column so that
    batches can skip historical data.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    retired_at: str | None = None

    @property
    def columns(self) -> list[str]:
        return names(self.fields)

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def key(self) -> str:
        """The primary key column name. Requires a single-column primary key."""
        (column,) = self.primary_key
        return column

    def field(self, name: str) -> Field:
        """Return the field with the given name."""
        return self.fields[self.columns.index(name)]

    def pick(self, *columns: str) -> tuple[Field, ...]:
        """Return the named fields without their defaults, for reuse in another table."""
        return tuple(replace(self.field(name), default=None) for name in columns)

    def extended(self, *fields: Field) -> TableSpec:
        """Return a copy of this spec with ``fields`` appended."""
        return replace(self, fields=self.fields + fields)

    def references_to(self, *parents: TableSpec) -> list[ForeignKey]:
        """Return this table's foreign keys that reference any of ``parents``."""
        parent_names = {parent.name for parent in parents}
        return [key for key in self.foreign_keys if key.parent in parent_names]

    def referenced_by(self, column: str) -> ForeignKey:
        """Create a foreign key from another table's ``column`` to this table's primary key."""
        return ForeignKey(column, self.name, self.key)


def keyed_table(
    name: str, *fields: Field, foreign_keys: Iterable[ForeignKey] = ()
) -> TableSpec:
    """Define a table whose primary key is its first column."""
    return TableSpec(name, fields, (fields[0].name,), tuple(foreign_keys))


def seen_ids_table(name: str, id_field: Field) -> TableSpec:
    """Define a deduplication table of the ids that a stream has already processed.

    Duplicates share a ``load_date``, which limits the data scanned by a lookup.
    """
    fields = (id_field, Field("load_date", "date"))
    return TableSpec(name, fields, (id_field.name,), retired_at="load_date")


REJECT_REASON = Field("reject_reason", "string")


def rejects_table(name: str, source: TableSpec) -> TableSpec:
    """Define a table of rejected ``source`` rows, with all source columns and a reject reason."""
    return TableSpec(name, (*source.fields, REJECT_REASON), source.primary_key)
