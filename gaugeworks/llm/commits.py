"""Atomic Parquet commits, tracked by name to support idempotent writes."""

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugeworks.folders import Folder
from gaugeworks.operators.frames import create_literal_df


@dataclass(frozen=True)
class CommitLog:
    """A file-based commit log that supports one writer at a time.

    Rows are written to a new folder under ``data``, then committed by an empty marker file under
    ``log``. Data from a failed attempt is never read, and nothing is renamed or overwritten.
    """

    folder: Folder
    ddl: str

    def has(self, name: str) -> bool:
        """Return whether a completed commit with this name exists."""
        return _digest(name) in (digest for _, digest, _ in self._entries())

    def count(self) -> int:
        """Return the number of completed commits."""
        return len(self._entries())

    def add(self, df: DataFrame, name: str = "") -> None:
        """Write ``df`` as the next commit."""
        attempt_id = uuid.uuid4().hex
        df.write.parquet((self.folder / "data" / attempt_id).uri)
        (self.folder / "log").put(f"{self.count():012d}-{_digest(name)}-{attempt_id}")

    def read_all(self) -> DataFrame:
        """Read the rows of all commits."""
        return self._read(self._entries())

    def read_last(self) -> DataFrame:
        """Read the latest commit, or return an empty DataFrame if there are no commits."""
        return self._read(self._entries()[-1:])

    def _entries(self) -> list[list[str]]:
        return [entry.split("-") for entry in (self.folder / "log").names()]

    def _read(self, entries: list[list[str]]) -> DataFrame:
        if not entries:
            return create_literal_df(self.folder.spark, [], self.ddl)
        paths = [
            (self.folder / "data" / attempt_id).uri for _, _, attempt_id in entries
        ]
        return self.folder.spark.read.schema(self.ddl).parquet(*paths)


def _digest(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()
