"""Job input tables, always read with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from parcelvault.model.star import CODE_DIMENSIONS, DIM_DATE
from parcelvault.model.tables import TableSpec
from parcelvault.sources import files
from parcelvault.sources.calendar import calendar
from parcelvault.sources.schema import require_schema
from parcelvault.sources.warehouse import Table, Warehouse


class Inputs:
    """Reader for a directory that stores each table as a ``<name>.parquet`` file or directory.

    It can also read a warehouse written by another job, so jobs can be chained.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._substitutes: dict[TableSpec, DataFrame] = {}

    def substituting(self, spec: TableSpec, df: DataFrame) -> Inputs:
        """Return a copy of these inputs with one table overridden by ``df``."""
        new_inputs = Inputs(self.spark, self.folder)
        new_inputs._substitutes = self._substitutes | {spec: df}
        return new_inputs

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table is available to read."""
        return (
            spec == DIM_DATE or self._is_delivered(spec) or self._stored(spec).exists()
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows, including duplicates. The date dimension is generated if it is missing."""
        if spec in self._substitutes:
            return self._substitutes[spec]
        if self._is_delivered(spec):
            return self.spark.read.schema(spec.ddl).parquet(self._path(spec))
        if self._stored(spec).exists():
            return self._stored(spec).read()
        if spec == DIM_DATE:
            return calendar(self.spark)
        raise FileNotFoundError(f"No table {spec.name} in {self.folder}")

    def read_all(self, specs: Iterable[TableSpec]) -> dict[TableSpec, DataFrame]:
        """Read several tables into the spec-to-DataFrame mapping that the audits expect."""
        return {spec: self.read(spec) for spec in specs}

    def distinct(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Read the primary key and ``columns`` (all columns by default), dropping duplicate rows.

        Partial aggregation collapses any number of duplicates before the shuffle. Passing
        ``columns`` prunes the other columns from the shuffle.
        """
        df = self.read(spec)
        df = df.select(spec.key, *columns) if columns else df
        return df if spec in CODE_DIMENSIONS else df.distinct()

    def stream(self, spec: TableSpec, max_files_per_batch: int) -> DataFrame:
        """Read an input table's existing and newly arriving files as a stream."""
        if not self._is_delivered(spec):
            raise FileNotFoundError(f"Nothing to stream from at {self._path(spec)}")
        reader = self.spark.readStream.schema(spec.ddl)
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # A plain path must be a directory, whereas a glob pattern can also match a single file.
        return reader.parquet(f"{self.folder}/{{{spec.name}}}.parquet")

    def require_declared_schema(self, spec: TableSpec) -> None:
        """Raise if the input files' columns or types differ from those declared in ``spec``."""
        if self._is_delivered(spec):
            reader = self.spark.read.option("mergeSchema", True)
            require_schema(reader.parquet(self._path(spec)), spec)

    def _is_delivered(self, spec: TableSpec) -> bool:
        return files.exists(self.spark, self._path(spec))

    def _stored(self, spec: TableSpec) -> Table:
        return Warehouse(self.spark, self.folder).table(spec)

    def _path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"
