"""Windows that Spark's built-in streaming aggregation cannot handle: count-based windows, session
windows on hot keys, and windows closed by a per-row watermark."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.columns import is_true, long_array
from tidemill.functions.temporal import epoch_ms
from tidemill.operators.folds import AssociativeAggregate, aggregate_by_key
from tidemill.operators.sessions import END, START, merge_sessions
from tidemill.plans.sizing import get_shuffle_partitions
from tidemill.plans.slices import quantiles, with_bucket_index
from tidemill.streaming.microbatch import MicroBatch

WATERMARK = "_watermark_ms"


@dataclass(frozen=True)
class WindowResults:
    """The windows closed by a batch, each emitted once, and those that are still open."""

    closed: DataFrame
    open: DataFrame


def aggregate_windows(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, AssociativeAggregate],
    is_closed: Column,
    name: str = "windows",
) -> WindowResults:
    """Aggregate rows into the windows identified by ``keys``, keeping one state row per open window."""
    windows_df = batch.share(
        aggregate_by_key(
            batch.with_state(name, df.select(*keys, *aggregates)), keys, aggregates
        )
    )
    batch.carry_over(name, windows_df.where(~is_closed))
    return WindowResults(
        closed=windows_df.where(is_closed), open=windows_df.where(~is_closed)
    )


def close_sessions(
    batch: MicroBatch,
    event_sessions_df: DataFrame,
    keys: Sequence[str],
    row_id_col: str,
    aggregates: Mapping[str, AssociativeAggregate],
    name: str = "sessions",
) -> DataFrame:
    """Merge the output of ``to_event_sessions`` into the open sessions and return those that can no longer be extended."""
    combined_df = batch.with_state(
        name, event_sessions_df.select(*keys, START, END, row_id_col, *aggregates)
    )
    sessions_df = batch.share(merge_sessions(combined_df, keys, row_id_col, aggregates))
    is_closed = batch.has_passed(epoch_ms(END))
    batch.carry_over(name, sessions_df.where(~is_closed))
    return sessions_df.where(is_closed).drop(row_id_col)


@dataclass(frozen=True)
class PerRowWatermarks:
    """A batch in which each row is annotated with the watermark at its arrival.

    Spark advances its watermark between micro-batches, so which rows it drops depends on batch
    boundaries. This watermark advances with every row, so lateness depends only on the data.
    """

    rows: DataFrame
    _final: bool
    _current_ms: int | None

    @classmethod
    def assign(
        cls,
        batch: MicroBatch,
        df: DataFrame,
        time_col: str,
        arrival_col: str,
        delay_ms: int,
        name: str = "watermark",
    ) -> PerRowWatermarks:
        """A row's watermark is the latest time of all rows that arrived before it, less the delay.

        The batch is cut into as many stretches of arrivals as there are tasks; each starts from the maximum before it.
        """
        candidate_ms = epoch_ms(time_col) - delay_ms
        boundaries = (
            df.agg(
                quantiles(arrival_col, max(get_shuffle_partitions(batch.spark), 2))
            ).first()[0]
            or []
        )
        bucketed_df = with_bucket_index(df, F.col(arrival_col), boundaries, "_stretch")
        max_by_bucket = dict(
            bucketed_df.groupBy("_stretch").agg(F.max(candidate_ms)).collect()
        )
        prefix_max = [batch.values.get(name)]
        for bucket in range(len(boundaries) + 1):
            prefix_max.append(
                max({prefix_max[-1], max_by_bucket.get(bucket)} - {None}, default=None)
            )
        batch.values[name] = prefix_max[-1]

        preceding_window = (
            Window.partitionBy("_stretch")
            .orderBy(arrival_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        watermark = F.greatest(
            F.max(candidate_ms).over(preceding_window),
            F.get(long_array(prefix_max), F.col("_stretch")),
        )
        return cls(
            bucketed_df.withColumn(WATERMARK, watermark).drop("_stretch"),
            batch.final,
            prefix_max[-1],
        )

    @staticmethod
    def missed(deadline_ms: Column) -> Column:
        """Return whether the watermark had reached the deadline when the row arrived."""
        return is_true(deadline_ms <= F.col(WATERMARK))

    def reached(self, deadline_ms: Column) -> Column:
        """Return whether the watermark has reached the deadline by the end of this batch."""
        if self._final or self._current_ms is None:
            return F.lit(self._final)
        return deadline_ms <= self._current_ms
