"""A Parquet table with one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from perigee.operators.frames import empty_dataframe, union_all
from perigee.operators.selection import latest_per_key
from perigee.runtime.folders import Folder, TemporaryFolder


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Each write adds a version folder, committed by its `_SUCCESS` marker.

    Interrupted writes cannot corrupt the table, and readers keep seeing the version they opened. A
    `snapshot` folder holds the full table; a `changes` folder holds upserts to earlier versions.
    Versions older than the latest snapshot are ignored. A long-lived writer deletes its own expired
    versions one snapshot later, to protect active readers. Concurrent writers are not supported.
    """

    folder: Folder
    schema: StructType
    keys: Sequence[str]
    changes_per_snapshot: int = 10
    # Version folders written by this instance, grouped by snapshot.
    _written: list[list[TemporaryFolder]] = field(
        default_factory=lambda: [[]], init=False
    )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        versions = [self._read_version(name) for name in self._live_versions()]
        if not versions:
            return empty_dataframe(self.folder.spark, self.schema)
        snapshot, *changes = versions
        if not changes:
            return snapshot
        ordered_changes = [
            df.withColumn("_order", lit(index)) for index, df in enumerate(changes)
        ]
        latest_changes = latest_per_key(
            union_all(ordered_changes), self.keys, ["_order"]
        )
        return self._apply(snapshot, latest_changes, latest_changes)

    def write_snapshot(self, df: DataFrame) -> None:
        """Replace the table contents with `df`, which must have unique keys."""
        self._write(df, "snapshot")

    def merge(self, updates: DataFrame, deleted: DataFrame | None = None) -> None:
        """Upsert `updates`, delete the keys in `deleted`, and write a new snapshot."""
        keys_to_remove = updates if deleted is None else union_all([updates, deleted])
        self.write_snapshot(self._apply(self.read(), keys_to_remove, updates))

    def upsert(self, updates: DataFrame) -> None:
        """Like `merge`, but for frequent small batches: write only `updates`, compacting periodically."""
        num_live_versions = len(self._live_versions())
        if num_live_versions == 0:
            self.write_snapshot(updates)
        elif num_live_versions <= self.changes_per_snapshot:
            self._write(updates, "changes")
        else:
            self.merge(updates)

    def _apply(
        self, existing: DataFrame, keys_to_remove: DataFrame, updates: DataFrame
    ) -> DataFrame:
        unchanged = existing.join(
            keys_to_remove.select(*self.keys), list(self.keys), "left_anti"
        )
        return updates.to(self.schema).unionByName(unchanged)

    def _live_versions(self) -> list[str]:
        """List the latest committed snapshot and the committed changes after it, oldest first."""
        versions: list[str] = []
        for name in reversed(self._versions()):
            if (self.folder / name / "_SUCCESS").exists():
                versions.insert(0, name)
                if name.split("-")[1] == "snapshot":
                    break
        return versions

    def _versions(self) -> list[str]:
        return self.folder.children("[0-9]*")

    def _read_version(self, name: str) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            (self.folder / name).path
        )

    def _write(self, df: DataFrame, kind: str) -> None:
        next_version = (
            max((int(name.split("-")[0]) for name in self._versions()), default=0) + 1
        )
        writer = df.to(self.schema).write
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        version_folder = TemporaryFolder(self.folder, f"{next_version:010d}-{kind}")
        writer.parquet(version_folder.path)

        if kind == "snapshot":
            self._written.append([])
        self._written[-1].append(version_folder)
        if len(self._written) > 2:
            for expired_folder in self._written.pop(0):
                expired_folder.delete()
