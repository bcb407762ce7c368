"""Test helpers for building small tables and comparing results."""

from collections.abc import Iterable, Mapping
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from parcelvault.model.tables import TableSpec

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_type(ddl_type: str) -> pa.DataType:
    if not ddl_type.startswith("struct<"):
        return _ARROW_TYPES[ddl_type]
    fields = (
        field.split(":") for field in ddl_type.removeprefix("struct<")[:-1].split(",")
    )
    return pa.struct([(name, _ARROW_TYPES[field_type]) for name, field_type in fields])


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"key string, amount int"``."""
    fields = [column.split() for column in ddl.split(",")]
    schema = pa.schema((name, _ARROW_TYPES[field_type]) for name, field_type in fields)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def append_input_file(
    input_dir: Path, spec: TableSpec, rows: Iterable[Mapping]
) -> None:
    """Append rows to an input table as a new Parquet file. Missing columns are set to null."""
    schema = pa.schema(
        (field.name, _to_arrow_type(field.type)) for field in spec.fields
    )
    table_dir = input_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{uuid4()}.parquet"
    )


def collect_sorted(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a tolerance because sums of doubles may differ by rounding.
    """
    actual_table = actual.toArrow()
    assert actual_table.schema.names == expected.schema.names
    assert actual_table.schema.types == expected.schema.types
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted(actual_table), collect_sorted(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
