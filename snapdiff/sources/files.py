"""Directory and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved using the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that are unaware of Hadoop's default file system."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return True if a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, path = self._resolve()
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self} to {target}")

    def read_json(self) -> dict:
        """Read and parse a small JSON file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: dict) -> None:
        """Atomically create a small JSON file. Raise ``FileExistsError`` if it already exists."""
        staging_path = self._sibling("draft")
        fs, path = staging_path._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        staging_path.move_to(self)

    def require_free(self) -> None:
        """Raise ``FileExistsError`` if the path already exists."""
        if self.exists():
            raise FileExistsError(
                f"{self} already exists; ask to replace it or choose another folder"
            )

    def fill(self, write_fn: Callable[[str], None], replace: bool = False) -> None:
        """Create this directory by calling ``write_fn``. Fail if it exists, unless ``replace`` is set.

        A replacement is fully written to a staging path before it is swapped in. The old directory is
        kept as a hidden sibling.
        """
        if not (replace and self.exists()):
            self.require_free()
            write_fn(self.path)
            return
        staging_path = self._sibling("draft")
        write_fn(staging_path.path)
        self.move_to(self._sibling("replaced"))
        staging_path.move_to(self)

    def _sibling(self, purpose: str) -> HadoopPath:
        """Return a unique hidden path in the same directory, which Spark readers ignore."""
        parent, separator, name = self.path.rpartition("/")
        return HadoopPath(
            self.spark, f"{parent}{separator}.{name}.{purpose}-{uuid.uuid4().hex[:12]}"
        )

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class RunDirectory(HadoopPath):
    """A uniquely named directory containing only this run's output. No other path type supports deletion."""

    def __init__(self, parent: HadoopPath, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        super().__init__(parent.spark, f"{parent}/{self.name}")

    def discard(self, keep: Collection[str] = ()) -> None:
        """Delete all entries not listed in ``keep``, or the whole directory if ``keep`` is empty."""
        for target in (
            [self / name for name in self.names() if name not in keep]
            if keep
            else [self]
        ):
            fs, path = target._resolve()
            if fs.exists(path) and not fs.delete(path, True):
                raise OSError(f"could not delete {target}")
