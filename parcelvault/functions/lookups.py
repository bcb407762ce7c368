"""Small static lookup tables as column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_lookup(key: Column, mapping: Mapping[int, object], default: object) -> Column:
    """Look up an integer key in ``mapping``, returning ``default`` for unknown or null keys.

    A map literal generates far less code than a ``CASE WHEN`` chain. A few such chains in one
    projection can make the generated code too large for the JVM to compile.
    """
    keys = F.lit(list(mapping)).cast("array<bigint>")
    lookup_map = F.map_from_arrays(keys, F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))
