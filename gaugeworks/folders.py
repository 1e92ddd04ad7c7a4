"""Directory operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory, identified by the same URI that Spark's readers and writers use."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this URI."""
        file_system, path = self._open()
        return file_system.exists(path)

    def create(self) -> "Folder":
        """Create the directory and its parents if they do not exist."""
        file_system, path = self._open()
        file_system.mkdirs(path)
        return self

    def create_temporary(self, name: str) -> "Folder":
        """Create a new subdirectory that is deleted when the Spark application exits."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.uri)
        file_system, path = child.create()._open()
        file_system.deleteOnExit(path)
        return child

    @contextmanager
    def temporary(self, name: str) -> Iterator["Folder"]:
        """Yield a new subdirectory that is deleted when the context exits."""
        child = self.create_temporary(name)
        try:
            yield child
        finally:
            file_system, path = child._open()
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        file_system, path = self._open()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def put(self, name: str, content: bytes = b"") -> None:
        """Write a small file to the directory."""
        file_system, path = (self / name)._open()
        stream = file_system.create(path)
        stream.write(content)
        stream.close()

    def get(self, name: str) -> bytes:
        """Read a small file from the directory."""
        file_system, path = (self / name)._open()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def hidden_sibling(self, suffix: str) -> "Folder":
        """Return the hidden sibling directory ``.<name>.<suffix>``, which Spark's readers ignore."""
        parent, slash, name = self.uri.rstrip("/").rpartition("/")
        return Folder(self.spark, f"{parent}{slash}.{name}.{suffix}")

    def move_to(self, target: "Folder") -> None:
        """Rename this directory or file to ``target``, which must not already exist."""
        file_system, path = self._open()
        if target.exists() or not file_system.rename(path, target._open()[1]):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def size_of(self, name: str) -> int:
        """Return the size of the named file in bytes, or 0 if it does not exist."""
        file_system, path = (self / name)._open()
        return (
            file_system.getFileStatus(path).getLen() if file_system.exists(path) else 0
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return (self / name).exists()

    def is_complete(self) -> bool:
        """Return whether the directory has the ``_SUCCESS`` marker of a completed write."""
        return self.has("_SUCCESS")

    def mark_complete(self) -> None:
        """Add the ``_SUCCESS`` marker if missing. Spark writes it unless the cluster disables it."""
        if not self.is_complete():
            self.put("_SUCCESS")

    def _open(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
