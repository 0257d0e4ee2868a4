"""Folder operations on the cluster's file system, using the Hadoop FileSystem API."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path or URI that Spark can read and write. It may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI, including the file system scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of direct children that match a glob pattern."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        glob_filter = self._hadoop_class("GlobFilter")(pattern)
        return sorted(
            status.getPath().getName()
            for status in file_system.listStatus(path, glob_filter)
        )

    def _resolve(self):
        path = self._hadoop_class("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")


class TemporaryFolder(Folder):
    """A folder with a unique random name, which makes it the only kind that is safe to delete."""

    def __init__(self, parent: Folder, prefix: str = "staged"):
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def delete(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def delete_when_application_ends(self) -> None:
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)
