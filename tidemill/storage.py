"""Path utilities for the cluster's shared file system, including scratch directories and atomic writes."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from tidemill.session import is_local


@dataclass(frozen=True)
class SharedPath:
    """A file or directory on any file system accessible through the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, posixpath.join(self.uri, name))

    @property
    def name(self) -> str:
        return posixpath.basename(self.uri.rstrip("/"))

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, posixpath.dirname(self.uri.rstrip("/")))

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def children(self) -> list[SharedPath]:
        """List the entries visible to Spark's readers, sorted by name. Empty if the directory does not exist."""
        if not self.exists():
            return []
        names = sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return [
            self / name
            for name in names
            if "=" in name or not name.startswith(("_", "."))
        ]

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._file_system.getContentSummary(self._path).getLength()

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, creating parent directories as needed."""
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, write_fn: Callable[[SharedPath], None]) -> bool:
        """Atomically create this path if it does not exist. Returns whether this call created it.

        ``write_fn`` writes to a hidden staging path in the same directory, which is then renamed. Readers never
        see partial output, and retrying after a failure neither duplicates nor overwrites data.
        """
        if self.exists():
            return False
        staging_path = self.parent / f"_attempt-{uuid.uuid4().hex}"
        write_fn(staging_path)
        staging_path.move_to(self)
        return True


class RollingPaths:
    """Publishes successive versions of an output and retains only the latest ``keep``.

    Only paths created by this instance are ever deleted.
    """

    def __init__(self, keep: int):
        self._keep = keep
        self._created: list[SharedPath] = []

    def publish(self, path: SharedPath, write_fn: Callable[[SharedPath], None]) -> None:
        if path.publish(write_fn):
            self._created.append(path)
        self.trim(self._keep)

    def trim(self, keep: int) -> None:
        while len(self._created) > keep:
            expired_path = self._created.pop(0)
            expired_path._file_system.delete(expired_path._path, True)


def get_shared_root(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return SharedPath(spark, checkpoint_dir)


def new_scratch_path(spark: SparkSession, prefix: str) -> SharedPath:
    """Return a unique scratch path under the shared root."""
    return get_shared_root(spark) / f"{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(
    spark: SparkSession, path: str | None, prefix: str = "output"
) -> SharedPath:
    """Return ``path`` if given, otherwise a new scratch path."""
    return SharedPath(spark, path) if path else new_scratch_path(spark, prefix)
