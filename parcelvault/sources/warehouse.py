"""Parquet-backed tables with declared schemas and atomic writes.

Each write goes to a new numbered folder, ``<warehouse>/<table>/<number>-<mode>-<id>``, and is
committed by adding ``_table.json`` to it. Nothing is overwritten or deleted, so a failed job
leaves the previous version readable, and a job can read the table it is writing to.
Each table supports only one writer at a time.

If a table declares ``retired_at``, large writes and compactions are partitioned by the month of
that column, so reads of open versions and recent history can prune older partitions.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.dates import month_start, is_null_or_on_or_after
from parcelvault.functions.frames import max_row_per_key, union_all
from parcelvault.model.tables import Field, TableSpec
from parcelvault.session import run_concurrently
from parcelvault.sources import files
from parcelvault.sources.schema import conform_to_schema
from parcelvault.sources.scratch import (
    Scratch,
    WriteResult,
    get_checkpoint_dir,
    write_parquet,
)
from parcelvault.sources.sieves import BloomFilter
from parcelvault.sources.sizes import is_large, is_worth_sifting

_log = logging.getLogger(__name__)

TABLE_SPEC_FILE = "_table.json"

# Tombstone column that marks the keys to delete in rows passed to ``Table.merge``.
IS_DELETED = "is_deleted"

_CREATE = "create"
_REPLACE = "replace"
_APPEND = "append"
_MERGE = "merge"

_RETIRED_MONTH = "retired_month"


@dataclass(frozen=True)
class _Commit:
    """Metadata of a committed write, parsed from its folder name."""

    folder: str
    number: int
    mode: str
    label: str | None

    @classmethod
    def at(cls, folder: str) -> _Commit:
        number, mode, _, *label = folder.rpartition("/")[2].split("-", 3)
        return cls(folder, int(number), mode, label[0] if label else None)


class Table:
    """A warehouse table. Write methods return a ``WriteResult`` with the rows written."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: TableSpec, label: str | None
    ):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self._label = label
        self._change_spec = spec.extended(Field(IS_DELETED, "boolean", default="false"))

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._writes())

    def has_label(self) -> bool:
        """Return whether any commit carries the label of this table's warehouse."""
        return any(
            commit.label == self._label for commit in self._writes() if commit.label
        )

    def generation(self) -> int:
        """Return the number of times the table has been initialized with ``create``."""
        return sum(commit.mode == _CREATE for commit in self._writes())

    def read(self, since: date | None = None) -> DataFrame:
        """Return a snapshot that is unaffected by later writes, or no rows if never written.

        If ``since`` is set, rows retired before that date are excluded.
        """
        return self._read(lambda rows: rows, since)

    @contextmanager
    def counterparts(
        self,
        batch: DataFrame,
        on: Sequence[str] | None = None,
        since: date | None = None,
        sift_if: Callable[[DataFrame], bool] = is_large,
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the batch and a superset of the ``read(since)`` rows that match it on ``on``.

        ``on`` defaults to the primary key. Any other join columns must never be changed by a merge.
        To avoid shuffling the whole table for a smaller batch, the batch is materialized and a
        ``BloomFilter`` of its keys prefilters the table scan. ``sift_if`` decides whether
        prefiltering the table is worth the extra write.
        """
        existing_df, on = self.read(since), on or self.spec.primary_key
        if not sift_if(existing_df):
            yield batch, existing_df
            return
        with Scratch(self.spark) as scratch:
            batch = scratch.pin(batch).rows
            key_filter = BloomFilter.of(
                conform_to_schema(
                    batch, TableSpec(self.spec.name, self.spec.pick(*on))
                ),
                on,
            )
            yield batch, self._read(lambda rows: key_filter.sift(rows, on), since)

    def create(self) -> WriteResult:
        """Create the table, or reset it to empty if it already exists."""
        return self._write(self._scan(self.spec, []), _CREATE)

    def replace(self, rows: DataFrame) -> WriteResult:
        """Replace the table's contents with ``rows``."""
        return self._write(conform_to_schema(rows, self.spec), _REPLACE)

    def append(self, rows: DataFrame) -> WriteResult:
        """Append rows without checking for duplicate keys."""
        return self._write(conform_to_schema(rows, self.spec), _APPEND)

    def insert_new(
        self, rows: DataFrame, sift_if: Callable[[DataFrame], bool] = is_large
    ) -> WriteResult:
        """Insert rows whose primary key is not in the table yet. Input keys must be unique."""
        if not self.exists():
            return self.append(rows)
        with self.counterparts(rows, sift_if=sift_if) as (rows, existing_df):
            return self.append(
                rows.join(existing_df, list(self.spec.primary_key), "anti")
            )

    def merge(self, rows: DataFrame) -> WriteResult:
        """Upsert or delete rows by primary key. Input keys must be unique.

        Only the changes are written; they are applied at read time (merge-on-read).
        """
        changes_df = conform_to_schema(rows, self._change_spec)
        if not self.exists():
            return self.append(changes_df.where(~F.col(IS_DELETED)))
        return self._write(changes_df, _MERGE)

    def fragments(self) -> int:
        """Return the number of commits that a read has to combine."""
        return len(self._live_writes())

    def compact(self, max_fragments: int = 1) -> None:
        """Rewrite the table as one Parquet folder if it has over ``max_fragments`` live commits."""
        if self.fragments() > max_fragments:
            self._write(self.read(), _REPLACE, by_month=True)

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted folders, which can be deleted while no job is running."""
        live_folders = {commit.folder for commit in self._live_writes()}
        return [
            path
            for path in files.glob_paths(self.spark, f"{self.folder}/*")
            if path not in live_folders
        ]

    def _writes(self) -> list[_Commit]:
        markers = files.glob_paths(self.spark, f"{self.folder}/*/{TABLE_SPEC_FILE}")
        return [_Commit.at(marker.rpartition("/")[0]) for marker in markers]

    def _live_writes(self) -> list[_Commit]:
        commits = self._writes()
        reset_indices = (
            i for i, commit in enumerate(commits) if commit.mode in (_CREATE, _REPLACE)
        )
        return commits[max(reset_indices, default=0) :]

    def _scan(
        self, spec: TableSpec, commits: list[_Commit], since: date | None = None
    ) -> DataFrame:
        if not commits:
            null_exprs = (
                f"cast(null as {field.type}) as `{field.name}`" for field in spec.fields
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        if since is None:
            reader = self.spark.read.schema(spec.ddl).option(
                "recursiveFileLookup", True
            )
            return reader.parquet(*(commit.folder for commit in commits))
        # The partition column is null for open rows and for all rows of an unpartitioned commit.
        reader = self.spark.read.schema(f"{spec.ddl}, {_RETIRED_MONTH} date")
        df = union_all(reader.parquet(commit.folder) for commit in commits)
        return df.where(
            is_null_or_on_or_after(_RETIRED_MONTH, since.replace(day=1))
        ).drop(_RETIRED_MONTH)

    def _read(
        self, prefilter: Callable[[DataFrame], DataFrame], since: date | None
    ) -> DataFrame:
        live_commits = self._live_writes()
        base_commits = list(
            takewhile(lambda commit: commit.mode != _MERGE, live_commits)
        )
        df = prefilter(self._scan(self.spec, base_commits, since))
        delta_commits = live_commits[len(base_commits) :]
        if delta_commits:
            # Folder names start with the commit number, so the greatest path is the latest commit.
            changes_df = self._scan(self._change_spec, delta_commits).select(
                "*", "_metadata.file_path"
            )
            changes_df, key_cols = prefilter(changes_df), list(self.spec.primary_key)
            latest_df = (
                max_row_per_key(changes_df, key_cols, ["file_path"])
                if len(delta_commits) > 1
                else changes_df
            )
            upserts_df = latest_df.where(~F.col(IS_DELETED).eqNullSafe(True))
            key_filter = (
                BloomFilter.of(changes_df, key_cols)
                if is_worth_sifting(df)
                else BloomFilter()
            )
            unchanged_df = key_filter.divert(
                df,
                key_cols,
                lambda candidates: candidates.join(changes_df, key_cols, "anti"),
            )
            df = union_all(
                part.select(self.spec.columns) for part in (unchanged_df, upserts_df)
            )
        return (
            df
            if since is None
            else df.where(is_null_or_on_or_after(self.spec.retired_at, since))
        )

    def _write(self, rows: DataFrame, mode: str, by_month: bool = False) -> WriteResult:
        commit_number = 1 + max((commit.number for commit in self._writes()), default=0)
        folder_name = "-".join(
            filter(None, [f"{commit_number:08d}", mode, uuid4().hex[:8], self._label])
        )
        folder = f"{self.folder}/{folder_name}"
        if self.spec.retired_at and mode != _MERGE and (by_month or is_large(rows)):
            with_month_df = rows.withColumn(
                _RETIRED_MONTH, month_start(F.col(self.spec.retired_at))
            )
            result = write_parquet(with_month_df, folder, [_RETIRED_MONTH])
            result = replace(result, rows=result.rows.drop(_RETIRED_MONTH))
        else:
            result = write_parquet(rows, folder)
        # Leave no-op writes uncommitted so that reruns do not slow down reads.
        if result.count or mode in (_CREATE, _REPLACE) or commit_number == 1:
            write_table_spec(self.spark, folder, self.spec)
        _log.info("%s: %s of %d rows", self.spec.name, mode, result.count)
        return result


def write_table_spec(spark: SparkSession, folder: str, spec: TableSpec) -> None:
    """Write the table spec as JSON to a fully written data folder, marking it as committed."""
    files.write_text(
        spark, f"{folder}/{TABLE_SPEC_FILE}", json.dumps(asdict(spec), indent=2)
    )


class Warehouse:
    """A folder of tables. Without a ``folder``, a new one under ``spark.checkpoint.dir``.

    A ``label`` is recorded with every write, which lets a job see whether it has already done it.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, label: str | None = None
    ):
        self.spark = spark
        self.folder = (
            folder
            or files.ManagedFolder(spark, get_checkpoint_dir(spark), "warehouse").path
        )
        self._label = label

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, whether or not it exists yet."""
        return Table(self.spark, f"{self.folder}/{spec.name}", spec, self._label)

    def read_all(self, specs: Iterable[TableSpec]) -> dict[TableSpec, DataFrame]:
        """Read several tables into a mapping from spec to DataFrame, as the audits expect."""
        return {spec: self.table(spec).read() for spec in specs}

    def replace_all(
        self, dfs_by_spec: Mapping[TableSpec, DataFrame]
    ) -> list[WriteResult]:
        """Replace the contents of several tables concurrently."""
        write_tasks = (
            partial(self.table(spec).replace, df) for spec, df in dfs_by_spec.items()
        )
        return run_concurrently(self.spark, write_tasks)
