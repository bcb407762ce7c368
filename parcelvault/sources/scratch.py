"""Materialize intermediate results to storage that survives executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcelvault.sources.files import ManagedFolder

# Used when the session sets no codec. Snappy compresses the digit strings in keys poorly.
_DEFAULT_CODEC = "zstd"

_ACTIVE_SCRATCH: ContextVar[Scratch | None] = ContextVar("home_of_pins", default=None)


@dataclass(frozen=True)
class WriteResult:
    """The rows read back from the written files, their count and any observed metrics."""

    rows: DataFrame
    count: int
    totals: dict[str, object]


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **totals: Column
) -> WriteResult:
    """Write rows to a new directory, collecting the row count and ``totals`` in the same pass."""
    observation = Observation()
    metric_cols = [total.alias(name) for name, total in totals.items()]
    observed_df = rows.observe(
        observation, F.count("*").alias("row_count"), *metric_cols
    )
    codec = rows.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", _DEFAULT_CODEC
    )
    observed_df.write.parquet(
        folder, partitionBy=list(partition_by) or None, compression=codec
    )
    metrics = dict(observation.get)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return WriteResult(written_df, metrics.pop("row_count"), metrics)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-process session may do without."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark_context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_process_temp_dir()


@cache
def _get_process_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="parcelvault-")


class Scratch:
    """A new directory for intermediate tables, deleted on exit when used as a context manager.

    Parquet is used instead of ``checkpoint()`` because it preserves column pruning and gives Spark
    accurate size statistics for choosing the next join's strategy.
    """

    def __init__(self, spark: SparkSession):
        self._folder = ManagedFolder(spark, get_checkpoint_dir(spark), "scratch")

    def pin(self, rows: DataFrame, **totals: Column) -> WriteResult:
        """Materialize rows as Parquet and truncate their lineage."""
        return write_parquet(rows, f"{self._folder.path}/{uuid4().hex}", **totals)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()


def pin(rows: DataFrame) -> DataFrame:
    """Materialize rows in the directory from ``get_active_scratch`` so they can be read later."""
    return get_active_scratch(rows.sparkSession).pin(rows).rows


def get_active_scratch(spark: SparkSession) -> Scratch:
    """Return the enclosing ``temporary_pins`` scratch, or a new one that is not cleaned up."""
    return _ACTIVE_SCRATCH.get() or Scratch(spark)


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a temporary ``Scratch`` that is also used by any ``pin`` calls within the block.

    It is deleted on exit, so use it for work that writes its results elsewhere.
    """
    with Scratch(spark) as scratch:
        token = _ACTIVE_SCRATCH.set(scratch)
        try:
            yield scratch
        finally:
            _ACTIVE_SCRATCH.reset(token)
