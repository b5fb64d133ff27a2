"""State persisted between micro-batches as plain Parquet tables.

Spark's state store sends all rows of a key to one task and fixes the number of partitions for the
life of a checkpoint. Tables have neither limit: a micro-batch is a batch job over its input and the
previous tables, so hot keys can be split, processing stays in the JVM, and a job can restart with
different parallelism or added columns. Small or short-lived state is rewritten by every
micro-batch. Large keyed tables are written as append-only deltas and compacted periodically.

Batch ``n`` reads the latest version before ``n`` and publishes version ``n``, so retrying it
after a failure is idempotent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from tidemill.storage import RollingPaths, SharedPath
from tidemill.streaming.sinks import format_batch_dir_name

_FULL_SNAPSHOT = "_whole"
_MIN_PARTS_TO_COMPACT = 4


class VersionedStateStore:
    """Stores a query's named state, versioned by batch ID."""

    def __init__(self, path: SharedPath):
        self.path = path
        self._written: dict[str, RollingPaths] = defaultdict(
            lambda: RollingPaths(keep=2)
        )

    def versions(self, name: str, before: int | None = None) -> list[SharedPath]:
        """List published versions, oldest first, optionally limited to batch IDs less than ``before``."""
        versions = (self.path / name).children()
        return (
            versions
            if before is None
            else [
                path for path in versions if path.name < format_batch_dir_name(before)
            ]
        )

    def publish(
        self, name: str, batch_id: int, write_fn: Callable[[SharedPath], None]
    ) -> SharedPath:
        """Publish a version that supersedes earlier ones, and delete stale versions written by this run."""
        version_path = self.path / name / format_batch_dir_name(batch_id)
        self._written[name].publish(version_path, write_fn)
        return version_path

    def parts(self, name: str, before: int | None = None) -> list[SharedPath]:
        """List the latest full snapshot and all subsequent deltas of an append-only state table."""
        versions = self.versions(name, before)
        snapshot_index = next(
            (
                i
                for i in reversed(range(len(versions)))
                if (versions[i] / _FULL_SNAPSHOT).exists()
            ),
            0,
        )
        return versions[snapshot_index:]

    def is_outgrown(self, name: str, before: int) -> bool:
        parts = self.parts(name, before)
        return (
            len(parts) >= _MIN_PARTS_TO_COMPACT
            and sum(part.size() for part in parts[1:]) >= parts[0].size()
        )

    def add_part(
        self,
        name: str,
        batch_id: int,
        write_fn: Callable[[SharedPath], None],
        is_whole: bool,
    ) -> None:
        def write_part(staging_dir: SharedPath) -> None:
            write_fn(staging_dir)
            if is_whole:
                (staging_dir / _FULL_SNAPSHOT).write_text("")

        (self.path / name / format_batch_dir_name(batch_id)).publish(write_part)
