"""Table-level data quality audits: row counts, null checks and length checks.

Each audit takes a mapping from table spec to DataFrame.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import create_literal_df, record, union_all
from parcelvault.model.tables import TableSpec
from parcelvault.operators.constraints import any_violation, length_checks, null_checks

Tables = Mapping[TableSpec, DataFrame]


class AuditFailed(RuntimeError):
    """Raised when a job's stored output fails an audit."""


def table_name(spec: TableSpec) -> Column:
    return F.lit(spec.name).alias("table_name")


def count_rows(tables: Tables) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables."""
    ones_df = union_all(
        df.select(table_name(spec), F.lit(1).alias("n")) for spec, df in tables.items()
    )
    zeros_df = create_literal_df(
        ones_df.sparkSession, [(spec.name, 0) for spec in tables], ones_df.columns
    )
    return (
        ones_df.union(zeros_df).groupBy("table_name").agg(F.sum("n").alias("row_count"))
    )


def count_nulls(tables: Tables) -> DataFrame:
    """Return ``row_count`` and ``null_count`` per non-nullable column, in one scan per table."""
    report_dfs = []
    for spec, df in tables.items():
        metrics = [
            record(
                column_name=F.lit(name),
                row_count=F.count("*"),
                null_count=F.count_if(is_null),
            )
            for name, is_null in null_checks(spec.fields).items()
        ]
        report_dfs.append(_explode_findings(spec, df, metrics))
    return union_all(report_dfs)


def count_length_violations(tables: Tables) -> DataFrame:
    """Return ``max_length``, ``longest`` and ``too_long`` per length-limited column.

    Each table is scanned once.
    """
    report_dfs = []
    for spec, df in tables.items():
        metrics = [
            record(
                column_name=F.lit(name),
                max_length=F.lit(spec.field(name).max_length),
                longest=F.max(F.length(name)),
                too_long=F.count_if(is_too_long),
            )
            for name, is_too_long in length_checks(spec.fields).items()
        ]
        report_dfs.append(_explode_findings(spec, df, metrics))
    return union_all(report_dfs)


def _explode_findings(
    spec: TableSpec, df: DataFrame, metrics: Sequence[Column]
) -> DataFrame:
    metrics_df = df.agg(F.array(*metrics).alias("findings"))
    return metrics_df.select(table_name(spec), F.inline("findings"))


def count_column_violations(tables: Tables) -> DataFrame:
    """Return the ``violations`` count for each violated ``not_null`` or ``length`` constraint.

    Valid rows are filtered out at the scan, and a single shuffle aggregates all tables.
    """
    violation_dfs = []
    for spec, df in tables.items():
        checks_by_kind = {
            "not_null": null_checks(spec.fields),
            "length": length_checks(spec.fields),
        }
        checks = {
            (name, kind): check
            for kind in checks_by_kind
            for name, check in checks_by_kind[kind].items()
        }
        labels = F.array(
            *(F.when(check, F.lit(list(label))) for label, check in checks.items())
        )
        invalid_df = df.where(any_violation(checks.values()))
        violation_dfs.append(
            invalid_df.select(table_name(spec), F.explode(labels).alias("label"))
        )
    column_name = F.col("label")[0]
    constraint = F.col("label")[1]
    return (
        union_all(violation_dfs)
        .dropna()
        .groupBy(
            "table_name",
            column_name.alias("column_name"),
            constraint.alias("constraint"),
        )
        .agg(F.count("*").alias("violations"))
    )
