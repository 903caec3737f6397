"""Hadoop file system operations that Spark's readers and writers don't provide."""

import copy
import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. No part of the failed write becomes visible."""


class Location:
    """A path on a Hadoop file system, resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Location":
        """Return the location of the named entry in this directory."""
        entry = copy.copy(self)
        entry.path = f"{self.path}/{name}"
        entry._handle = self._handle.suffix(f"/{name}")
        return entry

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._handle).getLength()

    def stamp(self) -> str:
        """Return a fingerprint that changes whenever files at this path are added or replaced."""
        if not self.exists():
            return f"{self.path}: absent"
        summary = self._files.getContentSummary(self._handle)
        modified_at = self._files.getFileStatus(self._handle).getModificationTime()
        return f"{self.path}: {summary.getFileCount()} files, {summary.getLength()} B, {modified_at}"

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        entries = self._files.listStatus(self._handle) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        temp_path = self.child(f".draft-{uuid.uuid4().hex}")._handle
        target_path = self.child(name)._handle
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise ConcurrentWriteError(
                f"{self.path}/{name} was written by someone else"
            )


class TemporaryFolder(Location):
    """A scratch directory with a unique random name. No other kind of path is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/ledgerloom-scratch-{uuid.uuid4().hex}")

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits. It must already exist."""
        self._files.deleteOnExit(self._handle)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._handle, True)


class Journal:
    """An append-only log of numbered, immutable JSON entries. The highest number is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._folder = Location(spark, path)

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest entry's number and content, or ``(0, {})`` if the journal is empty.

        Numbers are contiguous, so binary search finds the latest without listing the directory.
        """
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )
        entry = (
            json.loads(self._folder.child(_journal_entry_name(number)).read_text())
            if number
            else {}
        )
        return number, entry

    def add(self, number: int, entry: dict[str, Any]) -> None:
        """Commit an entry under the next number, raising if another writer has already used it."""
        self._folder.add_text(_journal_entry_name(number), json.dumps(entry, indent=1))

    def _is_free(self, number: int) -> bool:
        return not self._folder.child(_journal_entry_name(number)).exists()


def _journal_entry_name(number: int) -> str:
    return f"{number:010d}.json"
