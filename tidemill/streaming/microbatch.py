"""The per-micro-batch context of a streaming job: input rows, watermarks and state."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import any_of, is_true
from tidemill.functions.temporal import epoch_ms
from tidemill.storage import SharedPath
from tidemill.streaming.options import LateRowsError
from tidemill.streaming.sinks import Sink
from tidemill.streaming.source import END_MARKER, Source
from tidemill.streaming.state import VersionedStateStore

_ORIGIN = "_origin"
_VALUES = "values"
_CLOCK = "clock"
_MIN_TIME_MS = -(2**62)
_MAX_TIME_MS = 2**62


def connect(sources: Mapping[str, Source]) -> DataFrame:
    """Union sources of any schema into one stream, tagging each row with its source name."""
    tagged_dfs = [
        source.raw.toDF(
            *[f"{name}__{column}" for column in source.raw.columns]
        ).withColumn(_ORIGIN, F.lit(name))
        for name, source in sources.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


@dataclass(frozen=True)
class _EventTimeClock:
    """The watermarks before and after one micro-batch. All rows earlier than a watermark have arrived."""

    previous_watermark: int = _MIN_TIME_MS
    source_watermarks: dict[str, int] = field(default_factory=dict)
    sources_with_late_rows: list[str] = field(default_factory=list)

    @property
    def watermark(self) -> int:
        return min(self.source_watermarks.values(), default=_MIN_TIME_MS)


class MicroBatch:
    """One micro-batch of a streaming job. Operators take it as their first argument to access their state."""

    def __init__(
        self,
        number: int,
        connected_df: DataFrame,
        sources: Mapping[str, Source],
        state_store: VersionedStateStore,
        late_rows_path: SharedPath | None,
    ):
        self.number = number
        self.spark = connected_df.sparkSession
        self._connected = connected_df
        self._sources = sources
        self._state = state_store
        self._late = late_rows_path
        self._cached: list[DataFrame] = []
        self._written = {_VALUES, _CLOCK}
        self.values = self._previous_json(_VALUES)
        """A few JSON values, such as counters, that are handed from each micro-batch to the next."""

    def rows(self, source_name: str | None = None) -> DataFrame:
        """Return a source's new rows. The name is optional if the job has only one source.

        Rows behind the watermark fail the batch, unless the job has a late-row directory to quarantine them in.
        """
        (name,) = [source_name] if source_name else self._sources
        df = self._shaped(name)
        time_col = self._sources[name].time
        if time_col is None or name not in self._clock.sources_with_late_rows:
            return df
        if self._late is None:
            raise LateRowsError(
                f"{name} has rows behind the watermark; set them aside or start anew with more delay"
            )
        is_late = is_true(self.had_passed(epoch_ms(time_col)))
        self.emit(Sink(self._late / name), df.where(is_late))
        return df.where(~is_late)

    def _shaped(self, name: str) -> DataFrame:
        source = self._sources[name]
        source_df = self._connected.where(F.col(_ORIGIN) == name)
        return source.shape(
            source_df.select(
                *[f"{name}__{column}" for column in source.raw.columns]
            ).toDF(*source.raw.columns)
        )

    @property
    def final(self) -> bool:
        """Whether all sources have ended."""
        return self.watermark_ms == _MAX_TIME_MS

    @property
    def watermark_ms(self) -> int:
        """The watermark as of this batch: all rows with an earlier event time have arrived."""
        return self._clock.watermark

    def has_passed(self, time_ms: Column) -> Column:
        """Return whether the watermark has passed ``time_ms``, meaning all rows at or before it have arrived."""
        return F.lit(True) if self.final else time_ms < self.watermark_ms

    def had_passed(self, time_ms: Column) -> Column:
        """Return whether the watermark had already passed ``time_ms`` before this batch."""
        return time_ms < self._clock.previous_watermark

    @cached_property
    def _clock(self) -> _EventTimeClock:
        """This batch's watermarks, persisted before first use so that retries are deterministic."""
        clock_file = self._state.publish(
            _CLOCK,
            self.number,
            lambda file: file.write_text(json.dumps(asdict(self._advance()))),
        )
        return _EventTimeClock(**json.loads(clock_file.read_text()))

    def _advance(self) -> _EventTimeClock:
        previous_clock = _EventTimeClock(**self._previous_json(_CLOCK))
        watermarks = (
            dict.fromkeys(self._sources, _MIN_TIME_MS)
            | previous_clock.source_watermarks
        )
        late_sources = []
        for name, min_time_ms, max_time_ms, ended in self._progress().collect():
            if min_time_ms is not None and min_time_ms < previous_clock.watermark:
                late_sources.append(name)
            if (
                max_time_ms is not None
                and (delay_ms := self._sources[name].delay_ms) is not None
            ):
                watermarks[name] = max(watermarks[name], max_time_ms - delay_ms)
            if ended:
                watermarks[name] = _MAX_TIME_MS
        return _EventTimeClock(previous_clock.watermark, watermarks, late_sources)

    def _previous_json(self, name: str) -> dict[str, Any]:
        versions = self._state.versions(name, before=self.number)
        return json.loads(versions[-1].read_text()) if versions else {}

    def _progress(self) -> DataFrame:
        """Return each source's minimum and maximum event time in this batch, and whether it has ended."""
        end_markers = [
            F.col(f"{name}__{END_MARKER}")
            for name, source in self._sources.items()
            if source.is_finite
        ]
        end_marker_df = self._connected.where(any_of(end_markers))
        progress_df = end_marker_df.select(
            _ORIGIN,
            F.lit(None).cast("long").alias("time_ms"),
            F.lit(True).alias("ended"),
        )
        for name, source in self._sources.items():
            if source.time:
                progress_df = progress_df.union(
                    self._shaped(name).select(
                        F.lit(name), epoch_ms(source.time), F.lit(False)
                    )
                )
        return progress_df.groupBy(_ORIGIN).agg(
            F.min("time_ms"), F.max("time_ms"), F.max("ended")
        )

    def state(self, name: str, like: DataFrame) -> DataFrame:
        """Read a state table as of the previous batch, using the schema of ``like``.

        The table is initially empty. Columns added since it was saved are null.
        """
        return self._read(self._state.versions(name, before=self.number)[-1:], like)

    def with_state(self, name: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with a state table that has the same schema."""
        return rows.unionByName(self.state(name, like=rows))

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a state table for the next batch, and return it as read back from storage."""
        self._claim(name)
        return self._read(
            [
                self._state.publish(
                    name, self.number, lambda path: rows.write.parquet(path.uri)
                )
            ],
            rows,
        )

    def carry_over(self, name: str, rows: DataFrame) -> None:
        """Save state that only later batches read, skipping the write in the final batch."""
        if not self.final:
            self.save(name, rows)

    def accumulate(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to an append-only state table, avoiding a rewrite, and return them as read back from storage."""
        self._claim(name)
        self.emit(Sink(self._state.path / name), rows)
        return self._read(self._state.versions(name, before=self.number + 1)[-1:], rows)

    def accumulated(self, name: str, like: DataFrame) -> DataFrame:
        """Read the rows that earlier batches appended or merged into a table, using the schema of ``like``."""
        return self._read(self._state.parts(name, before=self.number), like)

    def merge_into(
        self,
        name: str,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Append changes to a merge-on-read table, and return ``merge_fn`` applied to all of its changes.

        The table is compacted only once the changes outgrow it, so the amortized cost per change stays constant.
        """
        self._claim(name)
        should_compact = self._state.is_outgrown(name, before=self.number)
        merged_df = merge_fn(
            changes_df.unionByName(self.accumulated(name, changes_df))
            if should_compact
            else changes_df
        )
        self._state.add_part(
            name,
            self.number,
            lambda path: merged_df.write.parquet(path.uri),
            is_whole=should_compact,
        )
        return merge_fn(
            self._read(self._state.parts(name, before=self.number + 1), changes_df)
        )

    def _claim(self, name: str) -> None:
        if name in self._written:
            raise ValueError(
                f"the state name {name!r} is taken; give each operator of a job its own"
            )
        self._written.add(name)

    def _read(self, paths: list[SharedPath], like: DataFrame) -> DataFrame:
        if not paths:
            null_cols = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in like.schema.toNullable()
            ]
            return self.spark.range(0).where(F.lit(False)).select(*null_cols)
        return self.spark.read.schema(like.schema).parquet(
            *[path.uri for path in paths]
        )

    def emit(self, sink: Sink, rows: DataFrame) -> None:
        sink.append(self.number, rows)

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist a DataFrame that feeds several outputs until the end of this batch."""
        self._cached.append(rows.persist())
        return rows

    def share(self, rows: DataFrame) -> DataFrame:
        """Cache a DataFrame that feeds one output and ``carry_over``, except in the final batch."""
        return rows if self.final else self.cache(rows)

    def __enter__(self) -> MicroBatch:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        for df in reversed(self._cached):
            df.unpersist()
        if exc_type is None and self.values:
            self._state.publish(
                _VALUES,
                self.number,
                lambda file: file.write_text(json.dumps(self.values)),
            )
