"""Conform DataFrames to a declared schema and validate them against it."""

from pyspark.sql import DataFrame

from parcelvault.model.tables import TableSpec


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the table's declared schema."""


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns by name, in order, casting them and dropping any others.

    Defaults apply only to columns missing from ``df``; nulls in existing columns are preserved.
    """
    column_exprs = {field.name: field.default for field in spec.fields}
    column_exprs.update({name: f"`{name}`" for name in df.columns})
    missing_columns = [name for name in spec.columns if column_exprs[name] is None]
    if missing_columns:
        raise SchemaMismatchError(
            f"{spec.name} has no default for absent columns {missing_columns}"
        )
    return df.selectExpr(
        *(
            f"cast({column_exprs[field.name]} as {field.type}) as `{field.name}`"
            for field in spec.fields
        )
    )


def require_schema(df: DataFrame, spec: TableSpec) -> None:
    """Raise unless ``df`` has exactly the declared columns and types, in any order."""
    expected = {(field.name, field.type) for field in spec.fields}
    actual = set(df.dtypes)
    if actual != expected:
        raise SchemaMismatchError(
            f"{spec.name} lacks {sorted(expected - actual)} "
            f"and has undeclared {sorted(actual - expected)}"
        )
