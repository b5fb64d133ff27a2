"""Per-key ordered stream processing: event-time buffering and window functions that span micro-batches.

Each operator keeps a few rows per key in state and prepends them to the next batch's rows. It then
delegates to the corresponding batch operator, including its skew handling for hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import is_true, or_zero, all_not_null, make_struct
from tidemill.functions.temporal import epoch_ms
from tidemill.operators.folds import LAST, MAX, MIN, SUM, aggregate_by_key
from tidemill.operators.frames import TimeFrame, with_frame_totals
from tidemill.operators.machines import (
    STATE_BEFORE,
    IS_LAST,
    STATE_AFTER,
    FiniteStateMachine,
)
from tidemill.operators.ordered import (
    CumulativeAggregate,
    WindowFunction,
    OrderedRows,
    OffsetFunction,
    preceding_agg,
    lead,
    row_number,
    running_agg,
)
from tidemill.operators.ranking import last_per_key
from tidemill.streaming.microbatch import MicroBatch

_IS_NEW = "_fresh"
_STATE = "_state"


def buffer_until_watermark(
    batch: MicroBatch, df: DataFrame, time_ms: Column, name: str = "waiting"
) -> DataFrame:
    """Buffer rows until the watermark passes ``time_ms``, and return those released in this batch.

    If ``time_ms`` is the rows' own event time, successive batches are in event-time order.
    """
    buffered_df = batch.with_state(name, df)
    batch.carry_over(name, buffered_df.where(~batch.has_passed(time_ms)))
    return buffered_df.where(batch.has_passed(time_ms))


def _union_with_state(
    batch: MicroBatch, name: str, df: DataFrame, state_cols: Sequence[str]
) -> DataFrame:
    """Union the batch's rows, flagged with ``_IS_NEW``, with the state rows, which have only ``state_cols``."""
    state_df = batch.state(name, like=df.select(*state_cols)).withColumn(
        _IS_NEW, F.lit(False)
    )
    return df.withColumn(_IS_NEW, F.lit(True)).unionByName(
        state_df, allowMissingColumns=True
    )


def with_stateful_window_functions(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_functions: Mapping[str, WindowFunction],
    name: str = "history",
) -> DataFrame:
    """Add ``running_agg``, ``preceding_agg``, ``row_number`` and ``lag`` columns over the whole stream so far.

    Batches must arrive in ``order_by`` order. The state holds each key's last rows, with one column per
    window function: the input value for a lag, or the running total (on the last row only) for an aggregate.
    A job can therefore add a window function between runs, which then starts with empty state.
    """
    aggregates = {
        column: fn.fold
        for column, fn in window_functions.items()
        if isinstance(fn, CumulativeAggregate) and not fn.ahead
    }
    lags = {
        column: -fn.offset
        for column, fn in window_functions.items()
        if isinstance(fn, OffsetFunction) and fn.offset < 0
    }
    if len(aggregates) + len(lags) < len(window_functions):
        raise ValueError("a measure on a stream cannot look at later rows")
    max_lag = max(lags.values(), default=1)

    input_df = df.withColumns(
        {column: fn.value for column, fn in window_functions.items()}
    )
    if aggregates:
        totals_df = input_df.agg(
            *[
                agg.aggregate(F.col(column)).alias(column)
                for column, agg in aggregates.items()
            ]
        )
        input_df = input_df.withColumns(
            {
                column: F.col(column).cast(widened_type)
                for column, widened_type in totals_df.dtypes
            }
        )
    windowed_df = batch.share(
        OrderedRows.by(
            _union_with_state(
                batch, name, input_df, [*keys, *order_by, *window_functions]
            ),
            keys,
            [_IS_NEW, *order_by],
        )
        .derive(**{f"_kept_{column}": F.col(column) for column in lags})
        .add(
            **{
                column: replace(fn, value=F.col(column))
                for column, fn in window_functions.items()
            },
            **{
                f"_kept_{column}": running_agg(agg, column)
                for column, agg in aggregates.items()
            },
            **{f"_ahead_{offset}": lead(_IS_NEW, offset) for offset in {1, max_lag}},
        )
        .rows
    )

    dtypes = dict(input_df.dtypes)
    is_last = F.col("_ahead_1").isNull()
    state_cols = [
        F.when(is_last | (column in lags), F.col(f"_kept_{column}"))
        .cast(dtypes[column])
        .alias(column)
        for column in window_functions
    ]
    batch.carry_over(
        name,
        windowed_df.where(F.col(f"_ahead_{max_lag}").isNull()).select(
            *keys, *order_by, *state_cols
        ),
    )
    return windowed_df.where(_IS_NEW).select(*input_df.columns)


def with_stateful_frame_totals(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    frames: Mapping[str, TimeFrame],
    name: str = "recent",
) -> DataFrame:
    """Apply ``with_frame_totals`` over the whole stream so far. Rows must have been buffered until their event time.

    For each key, the state holds one sum per timestamp still within range of a bounded frame, and one for all older rows.
    """
    if any(frame.upper_ms > 0 for frame in frames.values()):
        raise ValueError("a frame on a stream cannot reach into the future")
    time_col = order_by[0]
    sum_aggs = {frame.column: SUM for frame in frames.values()}
    history_df = _union_with_state(batch, name, df, [*keys, *order_by, *sum_aggs])
    lookback_ms = -min(bound for frame in frames.values() for bound in frame.edges)
    bucketed_df = history_df.withColumn(
        "_instant",
        F.when(~batch.has_passed(epoch_ms(time_col) + lookback_ms), F.col(time_col)),
    )
    batch.carry_over(
        name,
        aggregate_by_key(
            bucketed_df, [*keys, "_instant"], dict.fromkeys(order_by, MIN) | sum_aggs
        ),
    )
    return with_frame_totals(
        OrderedRows.by(history_df, keys, order_by), frames, F.col(_IS_NEW)
    ).drop(_IS_NEW)


def with_fsm_state(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fsm: FiniteStateMachine,
    event_col: str,
    name: str = "machines",
) -> DataFrame:
    """Run a finite state machine across batches and add ``STATE_BEFORE``. Keys in the initial state are evicted."""
    input_df = df.withColumn(_STATE, F.lit(None).cast("string"))
    history = OrderedRows.by(
        _union_with_state(batch, name, input_df, [*keys, *order_by, _STATE]),
        keys,
        [_IS_NEW, *order_by],
    )
    transitions_df = batch.share(fsm.run(history, F.col(event_col), jump=F.col(_STATE)))
    latest_state_df = last_per_key(
        transitions_df.where(IS_LAST).select(
            *keys, *order_by, F.col(STATE_AFTER).alias(_STATE)
        ),
        keys,
        order_by,
    )
    batch.carry_over(name, latest_state_df.where(F.col(_STATE) != fsm.initial))
    return transitions_df.where(_IS_NEW).select(*df.columns, STATE_BEFORE)


def with_ttl_total(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    increment: Column,
    ttl_ms: int,
    output_col: str,
    name: str = "counters",
) -> DataFrame:
    """Add a per-key running total that resets to 0 once ``ttl_ms`` has elapsed since its last write.

    ``order_by`` must start with the event time, and rows must have been buffered until that time. A row with a
    null ``increment`` reads the total without refreshing its TTL. Expired totals are evicted from state.
    """
    time_col = order_by[0]
    is_write = all_not_null("_increment")
    write_time_ms = F.when(all_not_null("_increment"), epoch_ms(time_col))
    input_df = df.withColumn("_increment", increment.cast("long"))
    combined_df = _union_with_state(
        batch, name, input_df, [*keys, *order_by, "_increment"]
    )
    history = OrderedRows.by(combined_df, keys, [_IS_NEW, *order_by]).add(
        _sum=running_agg(SUM, "_increment"),
        _written_before=preceding_agg(MAX, write_time_ms),
    )
    is_within_ttl = is_true(epoch_ms(time_col) - F.col("_written_before") < ttl_ms)
    totals_df = batch.share(
        history.add(
            _expired=running_agg(
                LAST,
                F.when(is_write & ~is_within_ttl, F.col("_sum") - F.col("_increment")),
            ),
            _last_write=running_agg(
                LAST,
                F.when(
                    is_write,
                    make_struct(**{column: F.col(column) for column in order_by}),
                ),
            ),
            _ahead=lead(_IS_NEW),
        ).rows
    )
    total = F.col("_sum") - F.col("_expired")
    counters_df = totals_df.where(F.col("_ahead").isNull()).select(
        *keys, "_last_write.*", total.alias("_increment")
    )
    batch.carry_over(
        name, counters_df.where(~batch.has_passed(epoch_ms(time_col) + (ttl_ms - 1)))
    )
    return totals_df.where(_IS_NEW).select(
        *df.columns, or_zero(F.when(is_write | is_within_ttl, total)).alias(output_col)
    )


def limit_by_arrival(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    arrival_col: str,
    limit: int,
    skip: int = 0,
    name: str = "arrivals",
) -> DataFrame:
    """Apply ``LIMIT`` and ``OFFSET`` in arrival order, per key or globally, and add a 1-based ``arrival_no``."""
    numbered_df = with_stateful_window_functions(
        batch, df, keys, [arrival_col], {"arrival_no": row_number()}, name
    )
    return numbered_df.where(F.col("arrival_no").between(skip + 1, skip + limit))
