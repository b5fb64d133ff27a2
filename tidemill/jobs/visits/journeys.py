"""Pattern matching over each visitor's events, ordered by event time and then by arrival order."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import all_not_null
from tidemill.functions.numbers import round_to_cents
from tidemill.functions.temporal import MINUTE, add_ms
from tidemill.jobs.visits.activity import read_visits
from tidemill.patterns.contiguous import (
    SKIP_RULE,
    find_preferred_matches,
    find_all_matches,
)
from tidemill.patterns.events import EventSequence, one, optional, repeat
from tidemill.patterns.mixed import Pattern
from tidemill.patterns.relaxed import RelaxedPattern
from tidemill.patterns.runs import take_while, valleys
from tidemill.patterns.skips import past_last, skip_to_first, skip_to_last, to_next
from tidemill.streaming.options import RowOrdering, StreamOptions
from tidemill.streaming.run import StreamRun

_FUNNEL_STEPS = ("view", "cart", "buy")


def _is_event(name: str) -> Column:
    return F.col("event_name") == name


def _event_seq(event: str) -> Column:
    return F.col(event)["seq"].alias(f"{event}_seq")


def _match_stream(
    run: StreamRun,
    visits: DataFrame,
    find_matches: Callable[[EventSequence], DataFrame],
) -> DataFrame:
    """Stream the events and append the matches finalized in each micro-batch."""
    source = run.stream(visits).with_event_time("ts")
    return run.append_each(
        source,
        lambda batch: find_matches(
            EventSequence(batch.rows(), ["visitor_id"], "ts", "seq", batch)
        ),
    )


def pattern_adjacent_funnel(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions | None = None
) -> DataFrame:
    """Match view, cart, buy sequences with strict contiguity (no other events in between)."""
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)

    def find_matches(events: EventSequence) -> DataFrame:
        matches = find_all_matches(
            events.in_event_time(),
            [one(name, _is_event(name)) for name in _FUNNEL_STEPS],
        )
        steps = matches.withColumns(
            {name: F.col("events")[index] for index, name in enumerate(_FUNNEL_STEPS)}
        )
        return steps.select(
            *map(_event_seq, _FUNNEL_STEPS),
            "visitor_id",
            F.col("buy.ts").alias("match_time"),
        )

    return _match_stream(run, read_visits(run, data_dir, "event_name"), find_matches)


def pattern_relaxed_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    within_ms: int = 5 * MINUTE,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Match every view, cart, buy sequence within ``within_ms``, allowing other events in between.

    ``is_next`` flags the match that uses the first cart after the view and the first buy after that cart.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)

    def find_matches(events: EventSequence) -> DataFrame:
        funnel = RelaxedPattern.over(
            events, {name: _is_event(name) for name in _FUNNEL_STEPS}, within_ms
        )
        return funnel.all_matches().select(
            *map(_event_seq, _FUNNEL_STEPS), "visitor_id", "is_next"
        )

    return _match_stream(run, read_visits(run, data_dir, "event_name"), find_matches)


def pattern_cart_timeouts(
    spark: SparkSession,
    data_dir: str,
    *,
    within_ms: int = 10 * MINUTE,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Match each cart with the next buy within ``within_ms``; abandoned carts go to the side output ``timed_out``.

    Returns both matched and abandoned carts.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    timeout_sink = run.sink("timed_out")

    def find_matches(events: EventSequence) -> DataFrame:
        carts = RelaxedPattern.over(
            events, {"cart": _is_event("cart"), "buy": _is_event("buy")}, within_ms
        ).next_matches()
        decided_at = F.coalesce("buy.ts", add_ms("cart.ts", within_ms)).alias(
            "decided_at"
        )
        timed_out = F.col("buy").isNull().alias("timed_out")
        outcomes = events.batch.cache(
            carts.select(
                _event_seq("cart"),
                "visitor_id",
                timed_out,
                _event_seq("buy"),
                decided_at,
            )
        )
        events.batch.emit(timeout_sink, outcomes.where("timed_out"))
        return outcomes.where("NOT timed_out")

    return _match_stream(
        run, read_visits(run, data_dir, "event_name"), find_matches
    ).union(timeout_sink.read())


def pattern_error_runs(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions | None = None
) -> DataFrame:
    """Match two to four consecutive errors, followed by zero or more (view, cart) pairs and an optional buy."""
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    steps = [
        repeat("errors", _is_event("error"), least=2, most=4),
        repeat("pairs", _is_event("view"), _is_event("cart"), least=0),
        optional("buy", _is_event("buy")),
    ]

    def find_matches(events: EventSequence) -> DataFrame:
        return find_preferred_matches(
            events.in_event_time(), steps, {"past_last": past_last}
        ).select(
            _event_seq("first"),
            _event_seq("last"),
            "visitor_id",
            F.col("errors").cast("int").alias("error_count"),
            F.col("pairs").cast("int").alias("pair_count"),
            (F.col("buy") > 0).alias("bought"),
        )

    return _match_stream(run, read_visits(run, data_dir, "event_name"), find_matches)


def pattern_recovered_purchases(
    spark: SparkSession,
    data_dir: str,
    *,
    min_errors: int = 3,
    within_ms: int = 10 * MINUTE,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Match ``min_errors`` or more consecutive errors, any later cart and the next higher-priced buy within ``within_ms``."""
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    recovery_pattern = (
        Pattern.begin("first", _is_event("error"), at_least=min_errors)
        .followed_by_any("cart", _is_event("cart") & all_not_null("price"))
        .followed_by(
            "buy", _is_event("buy"), given=F.col("buy.price") > F.col("cart.price")
        )
    )

    def find_matches(events: EventSequence) -> DataFrame:
        return recovery_pattern.matches(events, within_ms).select(
            *map(_event_seq, ("first", "cart", "buy")),
            "visitor_id",
            F.col("first.count").cast("int").alias("error_count"),
            F.col("cart.price").alias("cart_price"),
            F.col("buy.price").alias("buy_price"),
        )

    return _match_stream(
        run, read_visits(run, data_dir, "event_name", "price"), find_matches
    )


def pattern_skip_strategies(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions | None = None
) -> DataFrame:
    """Match three or four consecutive views under each of five after-match skip strategies."""
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    steps = [
        repeat("a", _is_event("view"), least=2, most=2),
        repeat("b", _is_event("view"), least=1, most=2),
    ]
    skip_strategies = {
        "to_next": to_next,
        "to_first_b": skip_to_first("b"),
        "to_last_b": skip_to_last("b"),
        "past_last": past_last,
    }
    output_cols = SKIP_RULE, _event_seq("first"), _event_seq("last"), "visitor_id"
    no_skip_cols = {
        SKIP_RULE: F.lit("no_skip"),
        "first": F.element_at("events", 1),
        "last": F.element_at("events", -1),
    }

    def find_matches(events: EventSequence) -> DataFrame:
        ready_events = events.in_event_time()
        no_skip_matches = (
            find_all_matches(ready_events, steps)
            .withColumns(no_skip_cols)
            .select(*output_cols)
        )
        return no_skip_matches.union(
            find_preferred_matches(ready_events, steps, skip_strategies).select(
                *output_cols
            )
        )

    return _match_stream(run, read_visits(run, data_dir, "event_name"), find_matches)


def pattern_budget_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: Decimal = Decimal("100.00"),
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Match the consecutive carts directly after each view while their cumulative price stays within ``budget``."""
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    is_priced_cart = _is_event("cart") & all_not_null("price", "volume")

    def find_matches(events: EventSequence) -> DataFrame:
        baskets = take_while(
            events.in_event_time(),
            _is_event("view"),
            is_priced_cart,
            round_to_cents("price"),
            lambda total, _: total <= budget,
        )
        return baskets.select(
            F.col("anchor.seq").alias("view_seq"),
            "visitor_id",
            _event_seq("last"),
            F.col("count").cast("int").alias("cart_count"),
            F.col("total").cast("decimal(18,2)").alias("total_price"),
        )

    return _match_stream(
        run, read_visits(run, data_dir, "event_name", "price", "volume"), find_matches
    )


def detect_price_dips(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions | None = None
) -> DataFrame:
    """Detect V-shaped dips in each visitor's event prices, reporting the bottom price and length of each."""
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)

    def find_matches(events: EventSequence) -> DataFrame:
        return valleys(events.in_event_time(), "price").select(
            _event_seq("bottom"),
            "visitor_id",
            _event_seq("start"),
            _event_seq("end"),
            F.col("bottom.price").alias("bottom_price"),
            F.col("length").cast("int").alias("event_count"),
            F.col("mean_falling").alias("avg_down_price"),
            F.col("end.ts").alias("match_time"),
        )

    return _match_stream(
        run,
        read_visits(run, data_dir, "price").where(all_not_null("price")),
        find_matches,
    )
