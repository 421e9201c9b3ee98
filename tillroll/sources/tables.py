"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Each write goes to a new folder under ``data`` and is committed by a numbered manifest under
``versions`` that lists the table's folders. A job that fails before the commit leaves the table
unchanged and is safe to retry. Each table supports one writer at a time. Tables in a
:class:`TableGroup` share their manifests, which allows atomic multi-table commits.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.errors import ConcurrentWriteError, MissingTableError
from tillroll.functions import quoted
from tillroll.sources import filesystem
from tillroll.sources.filesystem import ManagedFolder
from tillroll.sources.literals import create_literal_df

UNPARTITIONED = "all"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """A published table snapshot. ``parts`` maps each partition name to its folder."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    parts: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_json(cls, manifest: Mapping[str, Any]) -> Version:
        schema = StructType.fromJson(manifest["schema"])
        return cls(manifest["number"], schema, manifest["parts"], manifest["notes"])

    def to_json(self) -> dict[str, Any]:
        return {**vars(self), "schema": self.schema.jsonValue()}

    def changed_since(self, previous_parts: Mapping[str, str]) -> set[str]:
        """Return the partitions added, rewritten or dropped since an earlier version."""
        return {name for name, _ in self.parts.items() ^ previous_parts.items()}


def get_partition_names(df: DataFrame, column: str) -> set[str]:
    """Return the partition names for ``df`` when partitioned by the given date column."""
    # Collect as strings: rounding the last second of 9999 exceeds Python's maximum year.
    dates = df.select(column).distinct().select(quoted(column).cast("string")).collect()
    return {f"{column}={date or _NULL_PARTITION}" for (date,) in dates}


@dataclass(frozen=True)
class _VersionLog:
    spark: SparkSession
    path: str

    def latest(self) -> tuple[int, dict]:
        """Return the latest number and manifest, using binary search as versions are contiguous."""
        low, high = 0, 1
        while filesystem.exists(self.spark, self._file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if filesystem.exists(self.spark, self._file(mid)):
                low = mid
            else:
                high = mid
        if not low:
            return 0, {}
        return low, json.loads(filesystem.read_text(self.spark, self._file(low)))

    def add(self, number: int, manifest: Mapping[str, Any]) -> None:
        if not filesystem.create_file_atomically(
            self.spark, self._file(number), json.dumps(manifest)
        ):
            raise ConcurrentWriteError(
                f"{self.path} was changed by another job; run this again."
            )

    def _file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"


class VersionedTable:
    """A versioned Parquet table stored in its own folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version(self) -> Version:
        """Return the latest published version, or version 0 if there is none."""
        number, manifest = _VersionLog(self.spark, self.path).latest()
        return (
            Version.from_json({**manifest, "number": number}) if number else Version()
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def read(
        self, partitions: Iterable[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        version = version or self.version()
        if not version.number:
            raise MissingTableError(f"No table has been published at {self.path}")
        names = (
            version.parts.keys()
            if partitions is None
            else version.parts.keys() & set(partitions)
        )
        if not names:
            return create_literal_df(self.spark, [], version.schema)
        data_dir = f"{self.path}/data"
        reader = self.spark.read.schema(version.schema).option("basePath", data_dir)
        df = reader.parquet(
            *[f"{data_dir}/{version.parts[name]}" for name in sorted(names)]
        )
        return df.select(*[quoted(name) for name in version.schema.fieldNames()])

    def draft(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> Draft:
        """Stage a full overwrite of the table so it can be validated before publishing."""
        return self._write(self.version(), df, partition_by, {}, notes)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the whole table and return it as stored."""
        return self.draft(df, partition_by, notes).publish().read()

    def draft_partitions(
        self,
        df: DataFrame,
        partition_by: str | Sequence[str],
        partitions: Collection[str],
        notes: Mapping[str, Any] | None = None,
        base: Version | None = None,
    ) -> Draft:
        """Stage an overwrite of the given partitions with ``df``, leaving the others unchanged.

        Partitions are named by the first column of ``partition_by``. ``base`` is the version that
        ``df`` was derived from. Publishing fails if the table has changed since that version.
        """
        base = base or self.version()
        retained_parts = {
            name: folder
            for name, folder in base.parts.items()
            if name not in partitions
        }
        partition_cols = (
            [partition_by] if isinstance(partition_by, str) else partition_by
        )
        return self._write(base, df, partition_cols, retained_parts, notes)

    def append(
        self, df: DataFrame, name: str, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Append ``df`` under a name. Reusing a name overwrites it, so retries are idempotent."""
        base = self.version()
        self._write(base, df, (), base.parts, notes, name).publish()

    def superseded_folders(self) -> list[str]:
        """List the folders not referenced by the latest version, for retention cleanup."""
        referenced_folders = {
            folder.split("/")[0] for folder in self.version().parts.values()
        }
        all_folders = filesystem.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in all_folders
            if name not in referenced_folders
        ]

    def _write(
        self,
        base: Version,
        df: DataFrame,
        partition_by: Sequence[str],
        retained_parts: Mapping[str, str],
        notes: Mapping[str, Any] | None,
        name: str = UNPARTITIONED,
    ) -> Draft:
        # Use a Hive-style partition name so Spark reads multiple write folders as one table.
        folder = ManagedFolder(self.spark, f"{self.path}/data", "tillroll_write=w")
        try:
            df.write.partitionBy(*partition_by).parquet(folder.path)
        except Exception:
            folder.remove()
            raise
        if partition_by:
            names = [
                n for n in filesystem.list_names(self.spark, folder.path) if "=" in n
            ]
            new_parts = {partition: f"{folder.name}/{partition}" for partition in names}
        else:
            new_parts = {name: folder.name}
        version = Version(
            base.number + 1, df.schema, {**retained_parts, **new_parts}, notes or {}
        )
        return Draft(self, version, folder)

    def _publish(self, version: Version) -> None:
        _VersionLog(self.spark, self.path).add(version.number, version.to_json())


class TableGroup:
    """Tables under one root folder that are published together atomically.

    Reads use the snapshot from when the group was opened or last published, so queries that join
    its tables always see a consistent state.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = _VersionLog(spark, self.root)
        _, self._seen = self._files.latest()

    def table(self, name: str) -> VersionedTable:
        return _GroupedTable(self, name)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def version(self, name: str) -> Version:
        return Version.from_json(self._seen[name]) if name in self._seen else Version()

    def publish(self, versions: Mapping[str, Version]) -> None:
        """Atomically publish the given draft versions, keyed by table name."""
        number, manifest = self._files.latest()
        for name, version in versions.items():
            if manifest.get(name, {}).get("number", 0) != version.number - 1:
                raise ConcurrentWriteError(
                    f"{name} was changed by another job; run this again."
                )
        manifest |= {name: version.to_json() for name, version in versions.items()}
        self._files.add(number + 1, manifest)
        self._seen = manifest


class _GroupedTable(VersionedTable):
    def __init__(self, group: TableGroup, name: str):
        super().__init__(group.spark, f"{group.root}/{name}")
        self._group, self._name = group, name

    def version(self) -> Version:
        return self._group.version(self._name)

    def _publish(self, version: Version) -> None:
        self._group.publish({self._name: version})


@dataclass(frozen=True)
class Draft:
    """An uncommitted version that is fully written but not yet visible to readers."""

    table: VersionedTable
    version: Version
    folder: ManagedFolder

    def read(self) -> DataFrame:
        return self.table.read(version=self.version)

    def publish(self) -> Draft:
        """Commit this draft as the table's latest version."""
        self.table._publish(self.version)
        return self

    def discard(self) -> None:
        """Delete the files written by this draft."""
        self.folder.remove()
