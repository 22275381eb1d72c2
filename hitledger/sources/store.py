"""Parquet tables with atomic, manifest-based commits.

Overwriting Parquet in place is not atomic: an interrupted write can lose or duplicate rows.
Instead, each write goes to a new folder, and a small manifest listing the active folders is
committed last. Readers use the latest manifest, so they never see uncommitted data.

    <store>/manifests/v0000000007.json
    <store>/data/_write=<id>-<tier>/_table=<name>/<date column>=<date>/part-*.parquet

A store supports one writer at a time and never deletes data. ``retired_folders`` lists the
unreferenced folders that external lifecycle rules may purge.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from hitledger.sources.folders import Folder
from hitledger.sources.scratch import create_scratch_folder

Dates = Collection[date | None]

# Number of folders in one tier that triggers compaction into a single folder in the next tier.
FOLDERS_PER_TIER = 16

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table definition. ``partition_by`` is a date column, which bounds the partition count."""

    name: str
    schema: str
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


class Snapshot:
    """A view of a store's tables at one manifest version, plus any uncommitted changes."""

    def __init__(
        self, spark: SparkSession, data_folder: Folder, manifest: dict
    ) -> None:
        self._spark = spark
        self._data = data_folder
        self.manifest = manifest

    def read(self, table: Table, dates: Dates | None = None) -> DataFrame:
        """Read the table, optionally limited to ``dates``. An unwritten table reads as empty."""
        return self._read(table, self.folders(table, dates))

    def copy(self) -> "Snapshot":
        """Return a copy that is isolated from later changes to this snapshot."""
        return Snapshot(self._spark, self._data, deepcopy(self.manifest))

    def since(self, base_snapshot: "Snapshot") -> "Snapshot":
        """Return an incremental view of the rows written after ``base_snapshot``."""
        delta = self.copy()
        for table_name, folders in base_snapshot.manifest["tables"].items():
            delta._unlist(table_name, folders)
        return delta

    def folders(self, table: Table, dates: Dates | None = None) -> list[str]:
        """List the table's active folders, optionally limited to ``dates``."""
        folders = self.manifest["tables"].get(table.name, [])
        if dates is None:
            return folders
        requested_dates = set(dates)
        return [
            folder
            for folder in folders
            if _parse_partition_date(folder) in requested_dates
        ]

    def dates(self, table: Table) -> set[date | None]:
        """Return the dates of a partitioned table's non-empty partitions."""
        return {_parse_partition_date(folder) for folder in self.folders(table)}

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows. Large date partitions are written in parallel, small ones as one file."""
        self._write(_tag_with_table_name(df, table), table)

    def split(
        self, df: DataFrame, condition: Column, table: Table, fallback_table: Table
    ) -> None:
        """Append rows matching ``condition`` to ``table`` and the rest to ``fallback_table``.

        Both are written in a single pass. ``fallback_table`` must be unpartitioned.
        """
        is_match = col("_table") == table.name
        cols = table.columns
        fallback_cols = fallback_table.columns
        masked_cols = {
            c: when(is_match, col(c)) for c in cols if c not in fallback_cols
        }
        masked_cols |= {
            c: when(~is_match, col(c)) for c in fallback_cols if c not in cols
        }
        target = (
            when(condition, table.name).otherwise(fallback_table.name).alias("_table")
        )
        self._write(
            df.select(*dict.fromkeys(cols + fallback_cols), target).withColumns(
                masked_cols
            ),
            table,
        )

    def drop(self, table: Table, dates: Dates | None = None) -> None:
        """Drop the given date partitions, or all rows, as a metadata-only operation."""
        self._unlist(table.name, self.folders(table, dates))

    def replace(self, table: Table, df: DataFrame, dates: Dates | None = None) -> None:
        """Overwrite the given date partitions, or the whole table, with ``df``."""
        self.drop(table, dates)
        self.append(table, df)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the date partitions present in ``df`` with ``merge_fn(existing_df, df)``.

        ``df`` is evaluated more than once, so it should be staged.
        """
        dates = None
        if table.partition_by and self.folders(table):
            dates = [
                row[0] for row in df.select(table.partition_by).distinct().collect()
            ]
        self.replace(table, merge_fn(self.read(table, dates), df), dates)

    def upsert(self, table: Table, df: DataFrame, keys: list[str]) -> None:
        """Upsert ``df`` on ``keys``. The keys must determine the partition date."""

        def apply_upsert(target: DataFrame, source: DataFrame) -> DataFrame:
            cond = [target[key].eqNullSafe(source[key]) for key in keys]
            return target.join(source, cond, "left_anti").unionByName(
                source.select(*table.columns)
            )

        self.merge(table, df, apply_upsert)

    def compact(self, table: Table, dates: Dates | None = None) -> None:
        """Compact the small folders created by appends into one per date partition."""
        self.replace(table, self.read(table, dates), dates)

    def compact_tiers(self, table: Table) -> None:
        """Compact a partition's folders once ``FOLDERS_PER_TIER`` of them share a tier.

        When run after every append, this keeps both the folder count and write amplification
        logarithmic in the number of appends.
        """
        folders_by_partition_tier = defaultdict(list)
        for folder in self.folders(table):
            write_dir, _, subpath = folder.partition("/")
            folders_by_partition_tier[
                subpath, int(write_dir.partition("-")[2] or 0)
            ].append(folder)
        for (_, tier), folders in folders_by_partition_tier.items():
            if len(folders) >= FOLDERS_PER_TIER:
                self._write(
                    _tag_with_table_name(self._read(table, folders), table),
                    table,
                    tier + 1,
                )
                self._unlist(table.name, folders)

    def claim(self, source: str, batch_id: int = 0) -> bool:
        """Mark a batch of ``source`` as applied; return False if it or a later one already was."""
        if self.manifest["applied"].get(source, -1) >= batch_id:
            return False
        self.manifest["applied"][source] = batch_id
        return True

    def _read(self, table: Table, folders: list[str]) -> DataFrame:
        reader = self._spark.read.schema(table.schema)
        if not folders:
            return reader.parquet().limit(0)
        if table.partition_by:
            reader = reader.option("basePath", self._data.path)
        paths = [f"{self._data.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(*table.columns)

    def _unlist(self, name: str, folders: list[str]) -> None:
        to_remove = set(folders)
        tables = self.manifest["tables"]
        tables[name] = [
            folder for folder in tables.get(name, []) if folder not in to_remove
        ]

    def _write(self, df: DataFrame, table: Table, tier: int = 0) -> None:
        partition_cols = ["_table"]
        if table.partition_by:
            partition_cols.append(table.partition_by)
            df = df.hint("rebalance", *partition_cols)
        write_dir = f"_write=w{uuid.uuid4().hex}-{tier}"
        df.write.partitionBy(*partition_cols).parquet(f"{self._data.path}/{write_dir}")
        for folder in self._data.matching(write_dir + "/*=*" * len(partition_cols)):
            table_name = folder.split("/")[1].removeprefix("_table=")
            self.manifest["tables"].setdefault(table_name, []).append(folder)


class Store:
    """A folder of tables whose changes are committed together atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._manifests = Folder(spark, f"{self.path}/manifests")
        self._data = Folder(spark, f"{self.path}/data")
        self._version_seen = 0

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create a store in the shared checkpoint directory, deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "store"))

    def read(self, table: Table, dates: Dates | None = None) -> DataFrame:
        """Read the latest committed version of the table, optionally limited to ``dates``."""
        return self.snapshot().read(table, dates)

    def snapshot(self) -> Snapshot:
        """Return a consistent snapshot of all tables at the latest version."""
        manifest = {"version": 0, "tables": {}, "applied": {}}
        if version := self._newest_version():
            manifest = json.loads(self._manifests.read_text(_manifest_name(version)))
        return Snapshot(self.spark, self._data, manifest)

    @contextmanager
    def change(self) -> Iterator[Snapshot]:
        """Open a transaction that commits on exit, unless the block raises or changes nothing."""
        snapshot = self.snapshot()
        original_manifest_json = json.dumps(snapshot.manifest)
        yield snapshot
        if json.dumps(snapshot.manifest) != original_manifest_json:
            snapshot.manifest["version"] += 1
            file_name = _manifest_name(snapshot.manifest["version"])
            self._manifests.create_text(file_name, json.dumps(snapshot.manifest))

    def retired_folders(self, table: Table) -> list[str]:
        """List the table's obsolete or uncommitted folders. Call only between job runs."""
        roots = self._data.matching(f"_write=*/_table={table.name}")
        folders = [
            leaf
            for root in roots
            for leaf in self._data.matching(f"{root}/*=*") or [root]
        ]
        active_folders = set(self.snapshot().folders(table))
        return [
            f"{self._data.path}/{folder}"
            for folder in folders
            if folder not in active_folders
        ]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search from the last version seen.

        Versions are contiguous, so a few existence checks can replace a directory listing.
        """
        version, stride = self._version_seen, 1
        while self._manifests.has(_manifest_name(version + stride)):
            version, stride = version + stride, 2 * stride
        while stride := stride // 2:
            if self._manifests.has(_manifest_name(version + stride)):
                version += stride
        if not self._manifests.has(_manifest_name(version)):
            # Fall back to a listing: the store is new or its oldest manifests were purged.
            latest_manifest = self._manifests.last_matching(
                "v*.json"
            ) or _manifest_name(0)
            version = int(latest_manifest.removeprefix("v").removesuffix(".json"))
        self._version_seen = version
        return version


def _manifest_name(version: int) -> str:
    return f"v{version:010d}.json"


def _tag_with_table_name(df: DataFrame, table: Table) -> DataFrame:
    return df.select(*table.columns, lit(table.name).alias("_table"))


def _parse_partition_date(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)
