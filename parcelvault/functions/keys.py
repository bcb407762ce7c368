"""Business keys, hash keys and payload hash diffs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelvault.model.tables import Field

_SEPARATOR = "|"
_ESCAPE = "\\"
# Cannot collide with an escaped value, where a backslash is always followed by \ or |.
_NULL_MARKER = "\\N"


def _escape(value: Column | str) -> Column:
    for special_char in (_ESCAPE, _SEPARATOR):
        value = F.replace(value, F.lit(special_char), F.lit(_ESCAPE + special_char))
    return value


def normalise_key(value: Column | str) -> Column:
    """Upper-case the value and trim surrounding spaces. Tabs and inner spaces are preserved."""
    return F.upper(F.trim(value))


def _concat_escaped(first: Column | str, *rest: Column | str) -> Column | str:
    """Join the parts with a separator, escaping them so that field boundaries are unambiguous."""
    if not rest:
        return first
    exprs = [_escape(first)]
    for part in rest:
        exprs += [F.lit(_SEPARATOR), _escape(part)]
    return F.concat(*exprs)


def business_key(*parts: Column | str) -> Column:
    """Build a business key from the normalised parts, or null if any part is null or blank.

    Composite keys are joined with ``|`` after backslash-escaping each ``|`` and backslash.
    """
    return _concat_escaped(
        *(F.nullif(normalise_key(part), F.lit("")) for part in parts)
    )


def hash_key(*business_keys: Column | str) -> Column:
    """Return the 16-byte MD5 of a hub's business key, or of a link's keys in role order.

    The result is null if any key is null.
    """
    return F.unhex(F.md5(_concat_escaped(*business_keys)))


def hash_diff(payload: Iterable[Field]) -> Column:
    """Return a 16-byte hash diff that matches between rows exactly when their payloads are equal.

    The hash is null-safe, sensitive to case and spaces, and independent of time zone and locale.
    """
    values = [
        F.coalesce(_to_canonical_string(field), F.lit(_NULL_MARKER))
        for field in payload
    ]
    return hash_key(F.concat_ws(_SEPARATOR, *values))


def _to_canonical_string(field: Field) -> Column:
    value = F.col(field.name)
    if field.type == "string":
        return _escape(value)
    if field.type == "double":
        # Add zero to normalise -0.0, which equals 0.0 but casts to a different string.
        value = value + 0.0
    return value.cast("string")


def to_hex(value: Column | str) -> Column:
    """Format a binary hash as a lower-case hex string."""
    return F.lower(F.hex(value))


def format_id(number: Column, prefix: str, width: int) -> Column:
    """Format a prefixed, zero-padded id. Longer numbers are not truncated, so ids stay unique."""
    digits = number.cast("string")
    padded = F.lpad(digits, F.greatest(F.lit(width), F.length(digits)), F.lit("0"))
    return F.concat(F.lit(prefix), padded)
