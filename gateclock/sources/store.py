"""Versioned Parquet output that lets a job be rerun or interrupted without losing or duplicating rows.

A job writes all tables of one step to a hidden staging directory, then commits by renaming it to the step's version:

    <root>/version-00000002/flights/part=2013-03-01/*.parquet
    <root>/version-00000002/rejected/*.parquet
    <root>/version-00000002/_contents.json

The last file is a manifest mapping each table to the versions that hold its data, so a reader opens one file instead
of listing the history. Commits are atomic, and nothing is ever overwritten. Like a Spark streaming checkpoint, a store
requires a file system with atomic directory renames and supports one writer at a time.
"""

import bisect
import datetime
import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, trunc, unix_date
from pyspark.sql.types import StructType

from gateclock.functions.clock import flight_month, utc_date
from gateclock.schema import empty_dataframe
from gateclock.sources import files

_UNDATED_PARTITION = "undated"
_VERSION_PATTERN = re.compile(r"version-(\d+)")
_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""
_MANIFEST_FILE = "_contents.json"

# Table name -> partition value (or `_UNPARTITIONED`) -> versions that hold its current rows.
Manifest = dict[str, dict[str, list[int]]]


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    Each version that writes the table replaces it, or appends to it if `append` is set. With a `divided_by` partition
    expression, this applies per partition. The expression must have low cardinality, and its values must be plain
    directory names. `sorted_by` lists the columns to sort by within each partition's files.
    """

    name: str
    schema: StructType | str
    append: bool = False
    divided_by: Callable[[], Column] | None = None
    sorted_by: tuple[str, ...] = ()

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of `rows`."""
        return sorted(
            row[0] for row in rows.select(self.divided_by()).distinct().collect()
        )


def by_month() -> Column:
    """Return a partition expression for the first day of the flight's month."""
    return coalesce(flight_month().cast("string"), lit(_UNDATED_PARTITION))


def month_partitioner(timestamp_col: str) -> Callable[[], Column]:
    """Return a function that partitions by the first day of the UTC month of a non-null timestamp column."""
    return lambda: trunc(utc_date(timestamp_col), "month").cast("string")


def month_partition(flight_date: datetime.date | None) -> str:
    """Return the `by_month` partition value for a flight date."""
    return flight_date.replace(day=1).isoformat() if flight_date else _UNDATED_PARTITION


def collect_date_partitions(rows: DataFrame) -> dict[int, str]:
    """Map each flight date in `rows`, in days since the Unix epoch, to its `by_month` partition value."""
    return dict(
        rows.dropna(subset=["flightdate"])
        .select(unix_date("flightdate"), by_month())
        .distinct()
        .collect()
    )


def _partition_path(table_name: str, partition: str) -> str:
    return (
        table_name
        if partition == _UNPARTITIONED
        else f"{table_name}/{_PARTITION_COLUMN}={partition}"
    )


class Version:
    """A staged version that has not been committed yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._written: list[tuple[Table, list[str]]] = []

    def write(
        self, table: Table, rows: DataFrame, parts: Collection[str] = ()
    ) -> DataFrame:
        """Write a table and return the written rows, which stay readable until the version is committed.

        Partitions listed in `parts` are replaced even if `rows` has no data for them.
        """
        table_path = f"{self._folder}/{table.name}"
        if table.divided_by:
            partitioned_df = rows.withColumn(
                _PARTITION_COLUMN, table.divided_by()
            ).sortWithinPartitions(_PARTITION_COLUMN, *table.sorted_by)
            partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(table_path)
            for partition in parts:
                files.make_folder(
                    self._spark, f"{table_path}/{_PARTITION_COLUMN}={partition}"
                )
            self._written.append(
                (
                    table,
                    files.partition_values(self._spark, table_path, _PARTITION_COLUMN),
                )
            )
        else:
            rows.write.parquet(table_path)
            self._written.append((table, [_UNPARTITIONED]))
        return (
            self._spark.read.schema(table.schema)
            .parquet(table_path)
            .drop(_PARTITION_COLUMN)
        )

    def enter_into(self, manifest: Manifest, version_id: int) -> list[tuple[int, str]]:
        """Record the writes in `manifest` and return the version and relative path of each superseded directory."""
        superseded = []
        for table, partitions in self._written:
            for partition in partitions:
                version_ids = manifest.setdefault(table.name, {}).setdefault(
                    partition, []
                )
                if version_ids and not table.append:
                    superseded.append(
                        (version_ids.pop(), _partition_path(table.name, partition))
                    )
                version_ids.append(version_id)
        return superseded


class Store:
    """A versioned table store under one root directory. Versions are numbered consecutively from 0 or 1."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._own_versions: set[int] = set()
        self._own_superseded: list[tuple[int, str]] = []

    def versions(self) -> list[int]:
        """Return all committed version IDs in ascending order."""
        matches = map(_VERSION_PATTERN.fullmatch, files.names_in(self.spark, self.root))
        return sorted(int(match[1]) for match in matches if match)

    def has_version(self, version_id: int) -> bool:
        """Return whether the version has been committed."""
        return files.exists(self.spark, self._folder(version_id))

    def is_new(self) -> bool:
        """Return whether the store has no committed versions."""
        return not (self.has_version(0) or self.has_version(1))

    def next_version(self) -> int:
        """Return the ID after the last committed version, found by exponential search, or 1 for a new store."""
        upper_bound = 1
        while self.has_version(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda version_id: not self.has_version(version_id),
        )

    @contextmanager
    def commit(self, version_id: int | None = None) -> Iterator[Version]:
        """Stage and atomically commit a version, by default the next. On error, delete the staging directory."""
        version_id = self.next_version() if version_id is None else version_id
        staging_dir = f"{self.root}/_draft-{uuid.uuid4().hex}"
        files.make_folder(self.spark, staging_dir)
        try:
            yield (version := Version(self.spark, staging_dir))
            superseded = version.enter_into(manifest := self._contents(), version_id)
            files.write_bytes(
                self.spark,
                f"{staging_dir}/{_MANIFEST_FILE}",
                json.dumps(manifest).encode(),
            )
            files.rename(self.spark, staging_dir, self._folder(version_id))
        except Exception:
            self._remove(staging_dir)
            raise
        self._own_versions.add(version_id)
        expirable_paths = (
            f"{self._folder(old_id)}/{relative_path}"
            for old_id, relative_path in superseded
            if old_id in self._own_versions
        )
        self._own_superseded += [(version_id, path) for path in expirable_paths]

    def expire(self, keep: int = 10) -> None:
        """Delete partitions written by this instance that were superseded at least `keep` versions ago.

        Readers still using those older snapshots lose their files. Data from earlier runs is never deleted.
        """
        latest_version = max(self._own_versions, default=0)
        while (
            self._own_superseded and self._own_superseded[0][0] <= latest_version - keep
        ):
            self._remove(self._own_superseded.pop(0)[1])

    def parts(self, table: Table) -> list[str]:
        """Return the sorted partition values of a partitioned table."""
        return sorted(self._contents().get(table.name, {}))

    def current_folders(
        self, table: Table, parts: Collection[str] | None = None
    ) -> list[str]:
        """Return the directories in a table's current snapshot. Its other directories are safe to archive."""
        return [
            f"{self._folder(version_id)}/{_partition_path(table.name, partition)}"
            for partition, version_ids in self._contents().get(table.name, {}).items()
            if parts is None or partition in parts
            for version_id in version_ids
        ]

    def read(self, table: Table, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table's current snapshot, or only the given partitions. A table that was never written is empty."""
        paths = self.current_folders(table, parts)
        return (
            self.spark.read.schema(table.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, table.schema)
        )

    def read_days(self, table: Table, date_partitions: Mapping[int, str]) -> DataFrame:
        """Read a table partitioned `by_month`, filtered to the dates returned by `collect_date_partitions`.

        Predicate pushdown skips Parquet row groups that contain none of these dates.
        """
        dates_sql = (
            ", ".join(
                f"date_from_unix_date({epoch_day})" for epoch_day in date_partitions
            )
            or "NULL"
        )
        return self.read(table, set(date_partitions.values())).filter(
            f"flightdate IN ({dates_sql})"
        )

    def _folder(self, version_id: int) -> str:
        return f"{self.root}/version-{version_id:08d}"

    def _contents(self) -> Manifest:
        if self.is_new():
            return {}
        return json.loads(
            files.read_bytes(
                self.spark, f"{self._folder(self.next_version() - 1)}/{_MANIFEST_FILE}"
            )
        )

    def _remove(self, owned_path: str) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, owned_path)
        fs.delete(hadoop_path, True)
