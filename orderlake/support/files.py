"""Directory operations on any file system available to the Spark session (local, HDFS, object stores)."""

from __future__ import annotations

import secrets
import uuid
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder path. Use `folder / name` to build a child path, and pass `folder.path` to readers and writers."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def absolute(self) -> Folder:
        fs, path = self._open()
        return Folder(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def is_empty(self) -> bool:
        fs, path = self._open()
        return not fs.exists(path) or not len(fs.listStatus(path))

    def create(self) -> None:
        fs, path = self._open()
        fs.mkdirs(path)

    def subfolders(self) -> list[Folder]:
        """List immediate subfolders sorted by name, or an empty list if this folder does not exist."""
        return self._children(folders=True)

    def files(self) -> list[Folder]:
        """List files non-recursively, sorted by name, or an empty list if this folder does not exist."""
        return self._children(folders=False)

    def read_text(self) -> str:
        """Read the UTF-8 file at this path. Intended for small files."""
        fs, path = self._open()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def mark(self, marker: str) -> None:
        """Create an empty `_<marker>` file in this folder. Spark's readers ignore it."""
        fs, path = (self / f"_{marker}")._open()
        fs.create(path).close()

    def is_marked(self, marker: str) -> bool:
        return (self / f"_{marker}").exists()

    def hand_over(self, destination: Folder) -> None:
        """Move staged Parquet files to the destination table folder, which must be on the same file system."""
        files = [file for file in self.files() if file.name.endswith(".parquet")]
        if files:
            destination.create()
        for file in files:
            fs, path = file._open()
            if not fs.rename(path, (destination / file.name)._open()[1]):
                raise OSError(f"could not move {file.path} to {destination.path}")

    def new_subfolder(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subfolder. Names with the same prefix sort by creation time."""
        name = f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
        folder = OwnedFolder(self.spark, (self / name).path)
        folder.create()
        return folder

    def _children(self, folders: bool) -> list[Folder]:
        fs, path = self._open()
        entries = fs.listStatus(path) if fs.exists(path) else []
        names = sorted(
            entry.getPath().getName()
            for entry in entries
            if entry.isDirectory() == folders
        )
        return [self / name for name in names]

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Folder):
    """A folder created by `Folder.new_subfolder` in this process. Only these folders support deletion."""

    def remove(self) -> None:
        fs, path = self._open()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._open()
        fs.deleteOnExit(path)


def get_isolated_write_options() -> dict[str, str]:
    """Return writer options that prevent an append from committing task output left by a killed write."""
    return {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}
