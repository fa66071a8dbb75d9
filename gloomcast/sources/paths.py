"""Paths on any file system that Spark supports (``file:``, ``hdfs:``, ``s3a:`` and so on).

Used only for listings and small marker files; data is read and written by Spark tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StorePath:
    """A file or folder path, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: object) -> StorePath:
        return StorePath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _store(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, as it appears in Spark's file listings."""
        return self._store.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def child_names(self, folders_only: bool = False) -> Iterator[str]:
        """Yield the entry names in this folder, skipping those that Spark treats as hidden."""
        if not self.exists():
            return
        children = self._store.listStatusIterator(self._path)
        while children.hasNext():
            child = children.next()
            if folders_only and not child.isDirectory():
                continue
            if not (name := child.getPath().getName()).startswith(("_", ".")):
                yield name

    def is_empty(self) -> bool:
        return next(self.child_names(), None) is None

    def modified_at(self) -> float:
        """Return the last modification time, in epoch seconds."""
        return self._store.getFileStatus(self._path).getModificationTime() / 1000

    def read_text(self) -> str:
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._store.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def ensure_folder(self) -> None:
        self._store.mkdirs(self._path)

    def claim_file(self) -> OwnedPath | None:
        """Create an empty file at this path, or return ``None`` if it already exists."""
        return (
            OwnedPath(self.spark, self.uri)
            if self._store.createNewFile(self._path)
            else None
        )

    def new_folder(self, prefix: str) -> OwnedPath:
        """Create a uniquely named subfolder."""
        folder = OwnedPath(self.spark, str(self / f"{prefix}-{uuid.uuid4().hex}"))
        folder.ensure_folder()
        return folder


class OwnedPath(StorePath):
    """A path created by this process. Only owned paths may be deleted."""

    def remove(self) -> None:
        self._store.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._store.deleteOnExit(self._path)
