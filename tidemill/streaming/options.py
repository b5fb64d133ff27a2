"""Run configuration for streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto


class RowOrdering(Enum):
    """The row ordering that a job's result depends on."""

    ARRIVAL = auto()
    EVENT_TIME = auto()
    NONE = auto()


class LateRowsError(RuntimeError):
    """Raised when rows arrive after the results they belong to have been emitted."""


@dataclass(frozen=True)
class StreamOptions:
    """Options for one run of a streaming job.

    The final result does not depend on how the input is split into batches and runs. A row that
    arrives too late to be processed fails the run; it is never silently dropped.

    Attributes:
        folder: Directory for checkpoints, state and outputs. A later run with the same directory resumes
            the job. Defaults to a new directory under ``spark.checkpoint.dir``.
        final: Whether the input ends with this run, which closes all windows and fires all timers.
            Disable it for a table that is still growing.
        live: Skip replay and assume that the tables' files land in arrival order. The input is then unbounded.
        until: Replay up to the row with this arrival number, leaving the input open.
        batches: Minimum number of micro-batches in which to replay the stored rows.
        rows_per_task: Target maximum rows per task. A replay uses more micro-batches if it would be exceeded.
        max_delay_ms: Watermark delay, or how far rows can be out of order in event time. Windows close
            this long after their end. If unset, they stay open until the input ends.
        set_aside_late: Quarantine rows that exceed ``max_delay_ms`` in the job's ``late`` directory instead of failing.
            Not supported for jobs that use Spark's native windows.
        parallelism: Number of shuffle partitions for the run. Defaults to the session's setting.
    """

    folder: str | None = None
    final: bool = True
    live: bool = False
    until: int | None = None
    batches: int | None = None
    rows_per_task: int = 2_000_000
    max_delay_ms: int | None = None
    set_aside_late: bool = False
    parallelism: int | None = None

    @property
    def ends_input(self) -> bool:
        return self.final and not self.live and self.until is None

    def asks_for_replay(self, ordering: RowOrdering) -> bool:
        """Return whether rows must be replayed in arrival order, which a table's files do not guarantee."""
        uses_watermark = (
            ordering is RowOrdering.EVENT_TIME and self.max_delay_ms is not None
        )
        return (
            ordering is RowOrdering.ARRIVAL
            or uses_watermark
            or self.until is not None
            or self.batches is not None
        )
