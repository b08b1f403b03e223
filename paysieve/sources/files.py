"""Folder operations on any file system Spark is configured to access.

This module only deletes folders created by the current application.
"""

import time
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import cache
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

# Object stores that rename a folder by copying its files one by one.
_NON_ATOMIC_RENAME_SCHEMES = ("s3", "s3a", "s3n", "wasb", "wasbs")


class Folder:
    """A path on a Hadoop-compatible file system, for metadata and small text files only."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._location = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified, unescaped path, including its scheme."""
        return self._fs.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def is_file(self) -> bool:
        return self._fs.isFile(self._location)

    def is_mounted(self) -> bool:
        """Return whether the path is locally mounted rather than on HDFS or an object store."""
        return self._fs.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the total size of all files in the folder, in bytes."""
        return self._fs.getContentSummary(self._location).getLength()

    def create(self) -> "Folder":
        if not self._fs.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")
        return self

    def names(self, prefix: str) -> list[str]:
        """Return sorted entry names that start with `prefix`, or [] if the folder is missing."""
        entries = self._fs.listStatus(self._location) if self.exists() else []
        if not entries:
            return []
        # A table may have many batches, so fetch all paths from the JVM as one string: {a,b,c}.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        _, *entry_names = f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")
        return sorted(name for name in entry_names if name.startswith(prefix))

    def any_name(self) -> str:
        """Return one non-hidden entry name without a full listing, or an empty string if none."""
        entries = self._fs.listStatusIterator(self._location) if self.exists() else None
        while entries is not None and entries.hasNext():
            if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
                return name
        return ""

    def move_to(self, target: "Folder") -> bool:
        """Rename the folder atomically. If the target exists, change nothing and return False."""
        if self._fs.getUri().getScheme() in _NON_ATOMIC_RENAME_SCHEMES:
            raise OSError(
                f"{target.path} is in a store that cannot rename a folder in one step"
            )
        if target.exists():
            return False
        if not self._fs.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")
        return True

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        stream = self._fs.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a new hidden staging subfolder and delete it on exit.

        Spark readers skip names that start with an underscore, so staged data is not visible
        until it is moved out.
        """
        staging_folder = (self / f"_staging-{uuid4().hex}").create()
        try:
            yield staging_folder
        finally:
            staging_folder._discard()

    def temporary(self, prefix: str) -> "Folder":
        """Create a temporary subfolder that is deleted when the application exits."""
        temp_folder = (self / f"{prefix}-{uuid4().hex}").create()
        self._fs.deleteOnExit(temp_folder._location)
        return temp_folder

    def _discard(self) -> None:
        self._fs.delete(self._location, True)

    def _java(self, name: str):
        return getattr(self._spark._jvm, name)


class FolderSequence:
    """Atomically committed folders, named `prefix` plus a sequence number starting at 1.

    If `keep` is set, only the latest `keep` folders added by this instance are retained, so that a
    long-running job does not fill the disk. Folders created elsewhere are never deleted.
    """

    def __init__(self, path: str, prefix: str, keep: int | None = None) -> None:
        self._path = path
        self._prefix = prefix
        self._keep = keep
        self._added: deque[Folder] = deque()

    def numbers(self, spark: SparkSession) -> list[int]:
        names = Folder(spark, self._path).names(self._prefix)
        return [int(name.removeprefix(self._prefix)) for name in names]

    def last_number(self, spark: SparkSession) -> int:
        return max(self.numbers(spark), default=0)

    def folder(self, spark: SparkSession, number: int) -> Folder:
        return Folder(spark, f"{self._path}/{self._prefix}{number:010d}")

    @contextmanager
    def adding(self, spark: SparkSession, after: int) -> Iterator[Folder]:
        """Yield a staging folder and commit it as number `after + 1` if the block succeeds.

        Raises RuntimeError if another job has already committed that number.
        """
        target = self.folder(spark, after + 1)
        with Folder(spark, self._path).staging() as staging_folder:
            yield staging_folder
            if not staging_folder.move_to(target):
                raise RuntimeError(f"another job wrote {target.path} in the meantime")
        self._added.append(target)
        if self._keep and len(self._added) > self._keep:
            self._added.popleft()._discard()


class Janitor:
    """Garbage collector for unused folders that this application created for a table."""

    def __init__(self) -> None:
        self._is_shared: dict[str, bool] = {}
        self._idle_since: dict[str, float] = {}
        self._lock = Lock()

    @staticmethod
    @cache
    def of(table_path: str) -> "Janitor":
        """Return the application-wide instance for the given table path."""
        return Janitor()

    def made(self, path: str, shared: bool = False) -> None:
        """Track a new folder. A `shared` one may have other writers, so is deleted only if empty."""
        with self._lock:
            self._is_shared[path] = shared

    def sweep(
        self,
        spark: SparkSession,
        get_active_paths: Callable[[], set[str]],
        grace_period: timedelta,
    ) -> None:
        """Delete tracked folders that were first found unused at least `grace_period` ago."""
        with self._lock:
            now = time.monotonic()
            for path in sorted(
                self._is_shared.keys() - get_active_paths(), reverse=True
            ):
                if (
                    now - self._idle_since.setdefault(path, now)
                    < grace_period.total_seconds()
                ):
                    continue
                folder = Folder(spark, path)
                if not (self._is_shared[path] and folder.names("")):
                    folder._discard()
                del self._is_shared[path], self._idle_since[path]
