"""Session windows, built by merging each key's overlapping or adjacent event intervals.

Spark's ``session_window`` sorts all events of a key in one task. Here only session boundary
detection needs sorted rows, and it runs slice by slice. The rest is a regular aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import is_true
from tidemill.functions.temporal import add_ms
from tidemill.operators.folds import MAX, MIN, AssociativeAggregate, aggregate_by_key
from tidemill.operators.ordered import OrderedRows, preceding_agg, running_agg

START = "session_start"
END = "session_end"


def to_event_sessions(df: DataFrame, time_col: str, gap_ms: Column | int) -> DataFrame:
    """Convert each event to a single-event session lasting ``gap_ms``, which may be fixed or vary per event."""
    if isinstance(gap_ms, Column):
        gap_ms = F.when(gap_ms > 0, gap_ms).otherwise(
            F.raise_error("a session gap must be positive")
        )
    elif gap_ms <= 0:
        raise ValueError(f"a session gap must be positive, not {gap_ms}")
    return df.withColumns({START: F.col(time_col), END: add_ms(time_col, gap_ms)})


def merge_sessions(
    sessions_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    aggs: Mapping[str, AssociativeAggregate],
) -> DataFrame:
    """Merge sessions and aggregate their columns. The result can be merged again with additional sessions."""
    ordered = OrderedRows.by(
        sessions_df.select(*keys, START, END, id_col, *aggs), keys, [START, id_col]
    )
    with_max_end = ordered.add(_reach=preceding_agg(MAX, END))
    is_new_session = ~is_true(F.col(START) <= F.col("_reach"))
    labeled_df = with_max_end.add(
        _opened=running_agg(MAX, F.when(is_new_session, F.col(START)))
    ).rows.withColumn(START, F.col("_opened"))
    return aggregate_by_key(labeled_df, [*keys, START], {END: MAX, id_col: MIN, **aggs})
