"""Directory listing and small metadata files on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

# (application id, path) of each directory created by this module. Only these may be deleted.
_CREATED: set[tuple[str, str]] = set()


@dataclass(frozen=True)
class Folder:
    """A directory accessed via the Hadoop FileSystem API. Supports local, HDFS and cloud paths."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not the name of a subfolder")
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_note(self, name: str) -> dict:
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, content: dict) -> None:
        self.write_file(name, json.dumps(content).encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        if self.holds(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"could not write {self.path}/{name}")

    def create(self) -> None:
        """Create the directory, which must not already exist."""
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        _CREATED.add(self._identity)

    def create_until_exit(self) -> None:
        """Create the directory, which must not already exist, and delete it on application exit."""
        self.create()
        self._files.deleteOnExit(self._location)

    def is_own(self) -> bool:
        """Return whether the current application created the directory."""
        return self._identity in _CREATED

    def discard(self) -> None:
        """Delete the directory, or raise PermissionError if this application did not create it."""
        if not self.is_own():
            raise PermissionError(f"{self.path} was not created by this application")
        if not self._files.delete(self._location, True):
            raise OSError(f"could not remove {self.path}")
        _CREATED.remove(self._identity)

    @property
    def _identity(self) -> tuple[str, str]:
        return self.spark.sparkContext.applicationId, self.path

    def _child(self, name: str):
        return (self / name)._location

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
