"""A streaming source with event-time and end-of-input handling."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import ColumnLike
from tidemill.functions.temporal import epoch_ms, add_ms

END_MARKER = "_end"

# Upper bounds on the time from year 1 to the epoch, and from year 1 to year 9999, respectively.
_BEFORE_EPOCH_MS = 10**14
_ALL_TIME_MS = 4 * 10**14
_END_OF_TIME_MS = 10**15


@dataclass(frozen=True)
class Source:
    """A streaming DataFrame with the metadata that stateful operators need.

    Wraps any stream: ``Source(stream, time="ts", delay_ms=5_000)``. Without a delay, allowed lateness is unbounded.
    A bounded stream ends with a sentinel row whose ``_end`` column is true. ``steps`` transform all other rows.
    """

    raw: DataFrame
    time: str | None = None
    delay_ms: int | None = None
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    @property
    def is_finite(self) -> bool:
        return END_MARKER in self.raw.columns

    @property
    def rows(self) -> DataFrame:
        return self.shape(self.raw)

    def shape(self, raw_df: DataFrame) -> DataFrame:
        """Drop the sentinel row and apply the transformations to the raw stream or to one micro-batch."""
        df = (
            raw_df.where(~F.col(END_MARKER)).drop(END_MARKER)
            if END_MARKER in raw_df.columns
            else raw_df
        )
        for transform_fn in self.steps:
            df = transform_fn(df)
        return df

    def transform(self, transform_fn: Callable[[DataFrame], DataFrame]) -> Source:
        """Add a stateless, row-wise transformation."""
        return replace(self, steps=(*self.steps, transform_fn))

    def where(self, condition: Column) -> Source:
        return self.transform(lambda df: df.where(condition))

    def select(self, *columns: ColumnLike) -> Source:
        return self.transform(lambda df: df.select(*columns))

    def with_event_time(self, time_col: str) -> Source:
        return replace(self, time=time_col)

    def moved_back(self, max_shift_ms: int) -> Source:
        """Extend the watermark delay after a transformation that shifts event times back by up to ``max_shift_ms``."""
        return (
            self
            if self.delay_ms is None
            else replace(self, delay_ms=self.delay_ms + max_shift_ms)
        )

    def in_windows(
        self, agg_fn: Callable[[DataFrame], DataFrame], period_ms: int, start_col: str
    ) -> DataFrame:
        """Aggregate over Spark's event-time windows, which recur every ``period_ms``; ``start_col`` holds their start.

        Spark's watermark starts at the epoch, so event times are shifted past it by whole periods and shifted back
        afterwards. The sentinel row of a bounded stream advances the watermark past all event times, closing every window.
        """
        shift_ms = math.ceil(_BEFORE_EPOCH_MS / period_ms) * period_ms
        df = self.rows.withColumn(
            self.time, F.timestamp_millis(epoch_ms(self.time) + shift_ms)
        )
        sentinel_ts = F.timestamp_millis(F.lit(_END_OF_TIME_MS))
        if self.is_finite:
            df = df.unionByName(
                self.raw.where(END_MARKER).select(sentinel_ts.alias(self.time)),
                allowMissingColumns=True,
            )
        # Spark treats a row at the watermark as late, hence the extra millisecond. It never pushes an
        # event-time filter below the watermark, so the sentinel row advances it before being filtered out.
        delay_ms = _ALL_TIME_MS if self.delay_ms is None else self.delay_ms + 1
        watermarked_df = df.withWatermark(self.time, f"{delay_ms} milliseconds").where(
            F.col(self.time) < sentinel_ts
        )
        return agg_fn(watermarked_df).withColumn(
            start_col, add_ms(start_col, -shift_ms)
        )
