"""Command-line interface to run jobs, build a sample star schema, or query tables with SQL."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from types import NoneType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from parcelvault import streaming
from parcelvault.model import feeds
from parcelvault.model import star as star_model
from parcelvault.model.bookkeeping import BOOKKEEPING_SPECS
from parcelvault.plans import analytics, audit, history, sample, star, vault
from parcelvault.plans.sample.build import build_sample_star
from parcelvault.plans.sample.sizes import SampleSizes
from parcelvault.plans.staging import STAR_SOURCE
from parcelvault.plans.vault.integrity import check_vault_integrity
from parcelvault.plans.vault.later_snapshots import load_star_snapshot
from parcelvault.plans.vault.migration import VAULT_SPECS
from parcelvault.plans.vault.publishing import publish_tables
from parcelvault.plans.vault.repairs import vault_backfill
from parcelvault.session import build_session, run_concurrently
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.warehouse import Warehouse

JOBS = tuple(
    job
    for pkg in (sample, star, audit, vault, history, analytics, streaming)
    for job in pkg.JOBS
)

_TYPE_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def new_sample_star(spark: SparkSession, target: str, sizes: SampleSizes) -> DataFrame:
    """Build and validate a sample star schema of the given size from scratch."""
    return build_sample_star(Warehouse(spark, target), sizes)


def load_star(
    spark: SparkSession,
    data_dir: str,
    target: str,
    load_dts: datetime,
    record_source: str = STAR_SOURCE,
) -> DataFrame:
    """Load a star schema snapshot into a vault in one pass and count inserted rows per table."""
    snapshot = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, target)
    return load_star_snapshot(snapshot, warehouse, load_dts, record_source)


def publish(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Publish a stored vault or star schema as plain Parquet that any Spark session can read."""
    warehouse = Warehouse(spark, source)
    models = (star_model.TABLES, VAULT_SPECS)
    specs = [
        spec
        for m in models
        if any(warehouse.table(s).exists() for s in m)
        for spec in m
    ]
    if not specs:
        raise FileNotFoundError(f"No vault or star in {source}")
    return publish_tables(warehouse, specs, destination)


def check_vault(spark: SparkSession, target: str) -> DataFrame:
    """Count the rows, orphans and duplicate keys in each table of a stored vault."""
    return check_vault_integrity(Warehouse(spark, target))


def compact_vault(spark: SparkSession, target: str) -> DataFrame:
    """Compact each vault table into one Parquet folder and list the folders safe to delete."""
    tables = [
        Warehouse(spark, target).table(spec)
        for spec in (*VAULT_SPECS, *BOOKKEEPING_SPECS)
    ]
    run_concurrently(spark, (table.compact for table in tables))
    obsolete_folders = [
        (folder,) for table in tables for folder in table.obsolete_folders()
    ]
    return spark.createDataFrame(obsolete_folders, "obsolete_folder string")


def sql(spark: SparkSession, statement: str, folders: Sequence[str]) -> DataFrame:
    """Run a Spark SQL statement against the star, feed and vault tables in the given folders."""
    for folder in folders:
        inputs = Inputs(spark, folder)
        for spec in filter(
            inputs.has, (*star_model.TABLES, *feeds.TABLES, *VAULT_SPECS)
        ):
            inputs.read(spec).createOrReplaceTempView(spec.name)
    return spark.sql(statement)


COMMANDS = (
    new_sample_star,
    load_star,
    vault_backfill,
    publish,
    check_vault,
    compact_vault,
    sql,
)


def _get_parameters(func: Callable) -> list[tuple[str, type, object]]:
    """Return (name, type, default) for each parameter of a job or config class except ``spark``."""
    type_hints = get_type_hints(func)
    parameters = inspect.signature(func).parameters.values()
    return [
        (p.name, type_hints[p.name], p.default) for p in parameters if p.name != "spark"
    ]


def _add_arguments(parser: argparse.ArgumentParser, func: Callable) -> None:
    """Add a CLI argument for each parameter: positional if required, otherwise an option."""
    for name, param_type, default in _get_parameters(func):
        if is_dataclass(param_type):
            _add_arguments(parser, param_type)
            continue
        options = {"nargs": "+"} if get_origin(param_type) is Sequence else {}
        (param_type,) = set(get_args(param_type) or [param_type]) - {NoneType}
        if default is not inspect.Parameter.empty:
            name, options["default"] = f"--{name.replace('_', '-')}", default
        parser.add_argument(
            name, type=_TYPE_PARSERS.get(param_type, param_type), **options
        )


def _build_kwargs(func: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        name: (
            type_(**_build_kwargs(type_, args))
            if is_dataclass(type_)
            else getattr(args, name)
        )
        for name, type_, _ in _get_parameters(func)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its docstring and signature."""
    parser = argparse.ArgumentParser(prog="parcelvault", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in (*COMMANDS, *JOBS):
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        _add_arguments(command, job)
        command.add_argument("--output", help="a new folder for the result, as Parquet")
        command.add_argument(
            "--show", type=int, default=30, help="rows to print without --output"
        )
        command.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master URL and other Spark config come from ``spark-submit``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("parcelvault").setLevel(logging.INFO)
    result_df = args.job(build_session(), **_build_kwargs(args.job, args))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
