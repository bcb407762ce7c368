"""Row-level validation of declared constraints."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelvault.model.tables import Field


def null_checks(fields: Iterable[Field]) -> dict[str, Column]:
    """Map each non-nullable column to a condition that is true when its value is null."""
    return {field.name: F.isnull(field.name) for field in fields if not field.nullable}


def length_checks(fields: Iterable[Field]) -> dict[str, Column]:
    """Map each length-limited column to a condition that is true when its value is too long.

    Length is measured in code points, or in bytes for binary columns.
    """
    return {
        f.name: F.length(f.name) > f.max_length
        for f in fields
        if f.max_length is not None
    }


def any_violation(checks: Iterable[Column]) -> Column:
    """Return a non-null boolean column that is true if any of the conditions is true."""
    return F.coalesce(reduce(operator.or_, checks, F.lit(False)), F.lit(False))


def violating_columns(checks: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of failing columns, or an empty string if none."""
    return F.concat_ws(",", *(F.when(checks[name], name) for name in sorted(checks)))


def format_reject_reason(**checks_by_kind: Mapping[str, Column]) -> Column:
    """Build a reason such as ``missing: city,region; too_long: country``, or null if valid."""
    has_violation = {
        kind: any_violation(checks.values()) for kind, checks in checks_by_kind.items()
    }
    messages = [
        F.when(
            has_violation[kind], F.concat(F.lit(f"{kind}: "), violating_columns(checks))
        )
        for kind, checks in checks_by_kind.items()
    ]
    return F.when(any_violation(has_violation.values()), F.concat_ws("; ", *messages))


def constraint_violation(fields: Sequence[Field]) -> Column:
    """Return the reject reason for not-null and length violations, or null for a valid row."""
    return format_reject_reason(
        missing=null_checks(fields), too_long=length_checks(fields)
    )
