"""Session windows that are emitted when the watermark passes them, then retracted and re-emitted on late data.

Which sessions get emitted depends on arrival order, but only for a few rows. Rows ahead of the watermark cannot affect
an emitted session, and neither can late rows that fall within a still-open run of such rows. Each run is therefore
pre-aggregated into one partial session. Only sessions with several partial sessions are then merged in arrival order.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import (
    is_true,
    indicator,
    all_not_null,
    make_struct,
    explode_when,
)
from tidemill.functions.temporal import epoch_ms, from_epoch_ms
from tidemill.operators.changelog import SIGN_COLUMN, as_additions
from tidemill.operators.folds import FIRST, MAX, MIN, SUM, aggregate_by_key
from tidemill.operators.ordered import (
    OrderedRows,
    preceding_agg,
    following_agg,
    partition_agg,
    running_agg,
)
from tidemill.operators.scan import OUTPUT, StateMachine, run_state_machine
from tidemill.operators.sessions import END, START
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.windows import WATERMARK, PerRowWatermarks

REPLACED_BY = "replaced_by"

# A session is formed by its last-arriving row. The watermark is monotonic, so that row also saw the highest watermark.
_SESSION_AGGREGATES = {
    "start": MIN,
    "end": MAX,
    "count": SUM,
    "formed_by": MAX,
    "formed_at": MAX,
    "emitted": MIN,
}
_ENTRY_AGGREGATES = {"entered_by": MIN, "entered_at": MIN}
_MERGED_SESSIONS_TYPE = "array<struct<start:long,end:long,count:long,formed_by:long,formed_at:long,emitted:boolean>>"
_NO_WATERMARK = -(2**62)


def emit_session_changelog(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    order_by: tuple[str, str],
    gap_ms: int,
    delay_ms: int,
    name: str = "sessions",
) -> DataFrame:
    """Return this batch's changelog of emitted sessions. ``order_by`` names the event-time and arrival-number columns.

    Each row forms a new session that is merged with any overlapping or adjacent ones. A session is emitted once the
    watermark (the maximum event time minus ``delay_ms``) reaches its last millisecond. The output includes the arrival
    number of the row that formed the session, ``event_count``, and ``is_late``, which is true if it fired immediately.
    On a retraction, ``replaced_by`` is the arrival number of the row that caused it.
    Sessions are never evicted from state, because allowed lateness is unbounded.
    """
    if gap_ms < 1 or delay_ms < 0:
        raise ValueError(
            f"the gap must be positive and the delay not negative, unlike {gap_ms} and {delay_ms}"
        )
    time_col, arrival_col = order_by
    watermarks = PerRowWatermarks.assign(
        batch, df, time_col, arrival_col, delay_ms, f"{name}_watermark"
    )
    arrival_watermark = F.coalesce(WATERMARK, F.lit(_NO_WATERMARK))
    initial_session_cols = (
        epoch_ms(time_col),
        epoch_ms(time_col) + gap_ms,
        indicator(),
        F.col(arrival_col),
        arrival_watermark,
        F.lit(False),
    )
    new_df = watermarks.rows.select(*keys, *initial_session_cols).toDF(
        *keys, *_SESSION_AGGREGATES
    )
    state_df = batch.state(name, like=new_df).withColumn("ahead", ~F.col("emitted"))
    intervals_df = new_df.withColumn(
        "ahead", F.col("start") - 1 > F.col("formed_at")
    ).unionByName(state_df)
    partials_df = batch.cache(_pieces(batch.cache(intervals_df), keys))

    merged_df = aggregate_by_key(
        partials_df.withColumn("pieces", indicator()),
        [*keys, "session"],
        _SESSION_AGGREGATES | {"pieces": SUM},
    )
    is_closed = watermarks.reached(F.col("end") - 1)
    batch.carry_over(
        name,
        batch.cache(merged_df).withColumn("emitted", is_closed).select(*new_df.columns),
    )

    to_merge_df = partials_df.join(
        merged_df.where("pieces > 1"), [*keys, "session"], "semi"
    )
    state_machine = StateMachine(
        _merge_partial_session,
        ["entered_at", *_SESSION_AGGREGATES],
        _MERGED_SESSIONS_TYPE,
    )
    superseded_df = run_state_machine(
        to_merge_df, [*keys, "session"], ["entered_by"], state_machine
    )
    change_cases = (
        (
            ~F.col("emitted"),
            make_struct(
                **{REPLACED_BY: F.lit(None).cast("long"), SIGN_COLUMN: F.lit(1)}
            ),
        ),
        (
            F.lit(True),
            make_struct(**{REPLACED_BY: F.col("entered_by"), SIGN_COLUMN: F.lit(-1)}),
        ),
    )
    output_cols = [
        F.col("formed_by").alias(arrival_col),
        *keys,
        *_session_output_columns(),
    ]
    superseded_changes_df = superseded_df.select(
        *keys, "entered_by", F.inline(OUTPUT)
    ).select(*output_cols, explode_when(*change_cases))
    newly_closed_df = merged_df.where(is_closed & ~F.col("emitted")).select(
        *output_cols
    )
    return superseded_changes_df.unionByName(
        as_additions(newly_closed_df), allowMissingColumns=True
    )


def _session_output_columns() -> list[Column]:
    return [
        from_epoch_ms("start").alias(START),
        from_epoch_ms("end").alias(END),
        F.col("count").alias("event_count"),
        (F.col("formed_at") >= F.col("end") - 1).alias("is_late"),
    ]


def _pieces(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate each run of intervals ``ahead`` of the watermark, and label every partial session with its final ``session``."""
    start = F.col("start")
    end = F.col("end")
    is_ahead = F.col("ahead")
    is_run_start = is_ahead & ~is_true(start <= F.col("run_reach"))
    labelled_df = (
        OrderedRows.by(intervals_df, keys, ["start", "formed_by"])
        .add(
            reach=preceding_agg(MAX, end),
            run_reach=preceding_agg(MAX, F.when(is_ahead, end)),
            last=partition_agg(MAX, F.when(is_ahead, end)),
        )
        .add(
            session=running_agg(MAX, F.when(~is_true(start <= F.col("reach")), start)),
            run=running_agg(MAX, F.when(is_run_start, start)),
            run_end=following_agg(FIRST, F.when(is_run_start, F.col("run_reach"))),
        )
        .rows
    )
    run_end = F.coalesce("run_end", "last")
    in_run = is_ahead | (
        all_not_null("run")
        & ~F.col("emitted")
        & (end <= run_end)
        & (F.col("formed_at") < run_end - 1)
    )
    group_keys = {
        "run": F.when(in_run, F.col("run")),
        "alone": F.when(~in_run, F.col("formed_by")),
    }
    keyed_df = labelled_df.withColumns(
        group_keys
        | {"entered_by": F.col("formed_by"), "entered_at": F.col("formed_at")}
    )
    return aggregate_by_key(
        keyed_df,
        [*keys, "session", *group_keys],
        _SESSION_AGGREGATES | _ENTRY_AGGREGATES,
    ).drop(*group_keys)


def _merge_partial_session(
    sessions: list[dict] | None, watermark_ms: int, *piece: int
) -> tuple[list[dict], list[dict] | None]:
    """Merge a partial session into the sorted sessions, and output the superseded ones that the watermark had closed."""
    sessions = sessions or []
    new_session = dict(zip(_SESSION_AGGREGATES, piece, strict=True))
    overlap = slice(
        bisect_left(sessions, new_session["start"], key=itemgetter("end")),
        bisect_right(sessions, new_session["end"], key=itemgetter("start")),
    )
    superseded = sessions[overlap]
    reducers = {MIN: min, MAX: max, SUM: sum}
    sessions[overlap] = [
        {
            field: reducers[agg](part[field] for part in (*superseded, new_session))
            for field, agg in _SESSION_AGGREGATES.items()
        }
    ]
    return (
        sessions,
        [session for session in superseded if session["end"] - 1 <= watermark_ms]
        or None,
    )
