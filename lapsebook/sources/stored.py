"""Parquet tables that a job can update safely while it, or any other reader, reads them.

Overwriting a folder in place deletes the old rows before the new ones exist. Instead, new rows are
written to a new folder, and a small commit log entry then lists the folders that make up the
table. A job that fails at any point before that commit leaves the table unchanged.

The latest KEPT_VERSIONS versions stay readable. A run deletes the files it wrote for older
versions. It never deletes files written by another run; ``unused_folders`` lists those.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from lapsebook.frames import create_empty_df
from lapsebook.sources.files import HadoopFileSystem, UniqueFolder

MONTH_COLUMN = "stored_month"
UNDATED_PARTITION = "undated"

# Appends add folders. A month partition is compacted into one folder once it has this many.
MAX_FOLDERS_PER_MONTH = 64

# Parquet v2 has encodings for decimals and keys that make the mart a third smaller.
# Zstandard compression saves another fifth.
WRITE_OPTIONS = {"parquet.writer.version": "v2", "compression": "zstd"}

# A reader's snapshot stays readable until this many later versions are committed.
KEPT_VERSIONS = 4

_VERSION_NAME_PATTERN = re.compile(r"v\d+-[0-9a-f]{32}")

# Folders written by this run and not yet deleted, keyed by table path and folder name.
_WRITTEN: dict[str, dict[str, UniqueFolder]] = defaultdict(dict)


def _parse_partition_month(folder: str) -> str:
    return folder.partition("=")[2]


def _month_partition_sql(day: str) -> str:
    return f"coalesce(CAST(trunc(CAST({day} AS date), 'month') AS string), '{UNDATED_PARTITION}')"


def _disable_binary_stats_options(rows: DataFrame) -> dict[str, str]:
    """Return write options that disable min/max statistics for strings and high-precision decimals.

    Parquet computes these by comparing every value byte by byte, and labels and amounts are too
    poorly clustered for data skipping. Ids, dates and flags keep their statistics.
    """
    return {
        f"parquet.column.statistics.enabled#{field.name}": "false"
        for field in rows.schema
        if isinstance(field.dataType, StringType)
        or (isinstance(field.dataType, DecimalType) and field.dataType.precision > 18)
    }


class CommitLog:
    """A folder of sequentially numbered JSON entries. The latest defines the current state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = HadoopFileSystem(spark, folder)
        self._folder = folder
        self._seen = 0

    def _entry(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"

    def last_number(self) -> int:
        """Return the latest entry number. Numbers are contiguous from 1, so no listing is needed."""
        step = 1
        while step:
            if self._files.exists(self._entry(self._seen + step)):
                self._seen += step
                step *= 2
            else:
                step //= 2
        return self._seen

    def latest(self) -> dict[str, Any]:
        return next(iter(self.recent(1)), {})

    def recent(self, count: int) -> list[dict[str, Any]]:
        """Return up to ``count`` entries, newest first."""
        return [
            self._files.read_json(self._entry(n))
            for n in range(self.last_number(), 0, -1)[:count]
        ]

    def record(self, **entry: Any) -> None:
        self._files.write_json(self._entry(self.last_number() + 1), entry)


class PendingWrite(NamedTuple):
    """Rows that are written and can be validated, but are not committed yet."""

    rows: DataFrame
    folders: list[str]


class StoredTable:
    """A single-writer table with atomic commits.

    Args:
        schema: Allows the table to be read as empty before the first write.
        by_month_of: SQL expression for a date or timestamp. Rows are partitioned by its month,
            so that an update reads and rewrites only the affected partitions.
        sorted_by: Columns to sort by within each partition's files, to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        by_month_of: str | None = None,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._files = HadoopFileSystem(spark, path)
        self._path = self._files.absolute(path)
        self._journal = CommitLog(spark, f"{self._path}/journal")
        self._schema = schema
        self._by_month_of = by_month_of
        self._sorted_by = sorted_by

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._journal.last_number()

    @property
    def folders(self) -> list[str]:
        return self._journal.latest().get("folders", [])

    @property
    def exists(self) -> bool:
        return bool(self._journal.latest())

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata recorded with the latest commit, such as the writer's parameters."""
        return self._journal.latest().get("notes", {})

    @property
    def location(self) -> str:
        """The current data folder. Only valid for tables that are always fully overwritten."""
        (folder,) = self.folders
        return f"{self._path}/{folder}"

    @property
    def is_cleared(self) -> bool:
        """Whether the current version has no data files."""
        return not self.folders

    def months_of(self, rows: DataFrame) -> set[str]:
        """Collect the month partitions these rows map to. The calendar bounds the result size."""
        months = rows.selectExpr(_month_partition_sql(self._by_month_of)).distinct()
        return {row[0] for row in months.collect()}

    def as_sql(self) -> str:
        """Return a SQL reference to the current data of a table that is always fully overwritten."""
        return f"parquet.`{self.location.replace('`', '``')}`"

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the given month partitions."""
        entry = self._journal.latest()
        schema = entry.get("schema", self._schema)
        if schema is None:
            raise FileNotFoundError(f"no table has been stored at {self._path}")
        folders = entry.get("folders", [])
        if months is not None:
            folders = [
                folder for folder in folders if _parse_partition_month(folder) in months
            ]
        return self._scan(folders, schema)

    def write(self, rows: DataFrame, *extra_dfs: DataFrame) -> PendingWrite:
        """Write the DataFrames sequentially to a new folder without committing them."""
        target = UniqueFolder(self._spark, self._path, f"v{self.version + 1}")
        name = target.path.rpartition("/")[2]
        _WRITTEN[self._path][name] = target
        for df in (rows, *extra_dfs):
            self._add_files(df, target.path)
        folders = [name] if self._by_month_of is None else self._folders_in(name)
        return PendingWrite(self._scan(folders, _schema_ddl(rows)), folders)

    def _add_files(self, rows: DataFrame, path: str) -> None:
        if self._by_month_of is None:
            writer = rows.write.options(
                **WRITE_OPTIONS, **_disable_binary_stats_options(rows)
            )
            writer.mode("append").parquet(path)
        else:
            # Rebalancing coalesces small months into few files and splits skewed ones across tasks.
            with_month = rows.withColumn(
                MONTH_COLUMN, F.expr(_month_partition_sql(self._by_month_of))
            )
            rebalanced = with_month.hint("rebalance", MONTH_COLUMN)
            writer = rebalanced.sortWithinPartitions(
                MONTH_COLUMN, *self._sorted_by
            ).write
            writer.options(**WRITE_OPTIONS).parquet(path, "append", MONTH_COLUMN)

    def commit(
        self, pending_write: PendingWrite, keep: Collection[str] = (), **notes: Any
    ) -> None:
        """Commit a new version made up of the pending write and the ``keep`` folders."""
        folders = [*keep, *pending_write.folders]
        self._journal.record(
            schema=_schema_ddl(pending_write.rows), folders=folders, notes=notes
        )
        self._remove_own_leftovers()

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table and return a DataFrame backed by the new files."""
        pending_write = self.write(rows)
        self.commit(pending_write, **notes)
        return pending_write.rows

    def replace_months(
        self, rows: DataFrame, months: Collection[str], **notes: Any
    ) -> None:
        """Drop the given month partitions and add rows, then compact any fragmented partitions."""
        keep = [
            folder
            for folder in self.folders
            if _parse_partition_month(folder) not in months
        ]
        self.commit(self.write(rows), keep, **notes)
        folder_counts = Counter(map(_parse_partition_month, self.folders))
        fragmented = {
            month for month, n in folder_counts.items() if n >= MAX_FOLDERS_PER_MONTH
        }
        if fragmented:
            self.replace_months(self.read(fragmented), fragmented, **notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        self.replace_months(rows, (), **notes)

    def unused_folders(self) -> list[str]:
        """List folders no retained version references. Safe to delete while no writer is active."""
        referenced, unused = self._needed_folders(), []
        for name in filter(
            _VERSION_NAME_PATTERN.fullmatch, self._files.names(self._path)
        ):
            if name not in referenced:
                unused.append(name)
            else:
                unused += [
                    f
                    for f in self._folders_in(name)
                    if f.split("/")[1] not in referenced[name]
                ]
        return [f"{self._path}/{folder}" for folder in unused]

    def clear(self) -> None:
        self._journal.record(folders=[])

    def _folders_in(self, name: str) -> list[str]:
        children = self._files.names(f"{self._path}/{name}")
        return [
            f"{name}/{child}" for child in children if child.startswith(MONTH_COLUMN)
        ]

    def _needed_folders(self) -> dict[str, set[str]]:
        """Map each folder used by a retained version to its referenced month partitions, if any."""
        referenced = defaultdict(set)
        for entry in self._journal.recent(KEPT_VERSIONS):
            for name, *partitions in (folder.split("/") for folder in entry["folders"]):
                referenced[name].update(partitions)
        return referenced

    def _remove_own_leftovers(self) -> None:
        referenced = self._needed_folders()
        written = _WRITTEN[self._path]
        for name in list(written):
            if name not in referenced:
                written.pop(name).remove()
            elif referenced[name]:
                written[name].remove_all_but(referenced[name])

    def _scan(self, folders: Collection[str], schema: str) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, schema)
        paths = (f"{self._path}/{folder}" for folder in folders)
        return self._spark.read.schema(schema).parquet(*paths)


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(
        f"`{name.replace('`', '``')}` {sql_type}" for name, sql_type in rows.dtypes
    )
