"""Tests that compare event pattern matching with Python regular expressions, encoding each event as one letter."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tidemill.functions.temporal import from_epoch_ms
from tidemill.patterns.contiguous import (
    SKIP_RULE,
    find_preferred_matches,
    find_all_matches,
)
from tidemill.patterns.events import EventSequence, one, optional, repeat
from tidemill.patterns.mixed import Pattern
from tidemill.patterns.relaxed import RelaxedPattern
from tidemill.patterns.runs import find_increasing_runs, take_while, valleys
from tidemill.patterns.skips import past_last, skip_to_first, skip_to_last, to_next
from tidemill.streaming.options import StreamOptions
from tidemill.streaming.run import StreamRun

TEXTS = {
    1: "".join(random.Random(3).choices(["a", "a", "b", "bc", "c", "-"], k=70)),
    2: "a" * 13 + "b" * 9 + "bc" * 8,
    3: "ab",
}
SKIP_STRATEGIES = {
    "next": to_next,
    "past": past_last,
    "first": skip_to_first("y"),
    "last": skip_to_last("y"),
}


def letter(*letters):
    return F.col("letter").isin(*letters)


# In each regex, the capture group corresponds to pattern step "y".
PATTERNS = {
    "a{2,3}((?:bc)*)b?": lambda: [
        repeat("x", letter("a"), least=2, most=3),
        repeat("y", letter("b"), letter("c"), least=0),
        optional("z", letter("b")),
    ],
    "a([ab]+)b": lambda: [
        one("x", letter("a")),
        repeat("y", letter("a", "b")),
        one("z", letter("b")),
    ],
    "a+?([abc]{1,2}?)c": lambda: [
        repeat("x", letter("a"), greedy=False),
        repeat("y", letter("a", "b", "c"), most=2, greedy=False),
        one("z", letter("c")),
    ],
}


@pytest.fixture(scope="module")
def events(spark):
    data = [
        (key, position, 10 * position + key, symbol)
        for key, text in TEXTS.items()
        for position, symbol in enumerate(text)
    ]
    df = spark.createDataFrame(
        data, "key int, place long, seq long, letter string"
    ).coalesce(1)
    return EventSequence(
        df.withColumns(
            {"ts": from_epoch_ms("place"), "value": F.ascii("letter")}
        ).cache(),
        ["key"],
        "ts",
        "seq",
    )


def place_of(event):
    return F.floor(event["seq"] / 10)


def spans(matches_df):
    return matches_df.select(
        "key",
        SKIP_RULE,
        place_of(F.col("first")).alias("first"),
        place_of(F.col("last")).alias("last"),
    )


def find_regex_spans(expression):
    for key, text in TEXTS.items():
        for strategy in SKIP_STRATEGIES:
            start = 0
            while match := re.compile(expression).search(text, start):
                yield key, strategy, match.start(), match.end() - 1
                step_bounds = (
                    {"first": match.start(1), "last": match.end(1) - 1}
                    if match[1]
                    else {}
                )
                start = {"past": match.end(), **step_bounds}.get(
                    strategy, match.start() + 1
                )


def run_streaming_match(events, match_fn):
    run = StreamRun(events.rows.sparkSession, StreamOptions(batches=3, max_delay_ms=0))
    source = run.stream(events.rows).with_event_time("ts")
    return run.append_each(
        source,
        lambda batch: match_fn(
            EventSequence(batch.rows(), ["key"], "ts", "seq", batch).in_event_time()
        ),
    )


@pytest.mark.parametrize("expression", PATTERNS)
def test_preferred_matches_in_batch_mode(events, expression):
    assert_same_rows(
        spans(find_preferred_matches(events, PATTERNS[expression](), SKIP_STRATEGIES)),
        find_regex_spans(expression),
    )


@pytest.mark.parametrize("expression", PATTERNS)
def test_preferred_matches_in_streaming_mode(events, expression):
    assert_same_rows(
        run_streaming_match(
            events,
            lambda batch_events: spans(
                find_preferred_matches(
                    batch_events, PATTERNS[expression](), SKIP_STRATEGIES
                )
            ),
        ),
        find_regex_spans(expression),
    )


def test_preferred_matches_across_slices(events, tiny_slices):
    expression = "a([ab]+)b"
    assert_same_rows(
        spans(find_preferred_matches(events, PATTERNS[expression](), SKIP_STRATEGIES)),
        find_regex_spans(expression),
    )


def test_measures_aggregate_step_events(events):
    expression = "a{2,3}((?:bc)*)b?"
    measures = {"weight": F.sum(F.when(F.col("step") == "y", F.col("value")))}
    matches_df = find_preferred_matches(
        events, PATTERNS[expression](), {"past": past_last}, measures
    )
    expected = [
        (key, match.start(), len(match[1]) // 2, sum(map(ord, match[1])) or None)
        for key, text in TEXTS.items()
        for match in re.finditer(expression, text)
    ]
    assert_same_rows(
        matches_df.select("key", place_of(F.col("first")), "y", "weight"), expected
    )


def test_find_all_matches_returns_every_length(events):
    matches_df = find_all_matches(
        events,
        [repeat("x", letter("a"), most=2), optional("y", letter("b"), letter("c"))],
    )
    expected = [
        (key, start, length)
        for key, text in TEXTS.items()
        for length in range(1, 5)
        for start in range(len(text) - length + 1)
        if re.fullmatch("a{1,2}(bc)?", text[start : start + length])
    ]
    assert_same_rows(
        matches_df.select("key", place_of(F.col("events")[0]), F.size("events")),
        expected,
    )


def test_next_matches_include_timed_out_partial_matches(events, either_slicing):
    pattern = RelaxedPattern.over(
        events, {symbol: letter(symbol) for symbol in "abc"}, within_ms=4
    )
    expected = []
    for key, text in TEXTS.items():
        for start in (match.start() for match in re.finditer("a", text)):
            prefix_match = re.compile("a(?:[^b]*(b)(?:[^c]*(c))?)?").match(
                text, start, start + 4
            )
            expected.append(
                (
                    key,
                    start,
                    *[
                        prefix_match.start(step) if prefix_match[step] else None
                        for step in (1, 2)
                    ],
                )
            )
    assert_same_rows(
        pattern.next_matches().select(
            "key", *[place_of(F.col(step)) for step in "abc"]
        ),
        expected,
    )


@pytest.mark.parametrize(
    "find",
    [
        lambda events: find_increasing_runs(events, "value"),
        lambda events: valleys(events, "value"),
        lambda events: take_while(
            events,
            letter("a"),
            letter("b", "c"),
            F.col("value"),
            lambda total, count: (total < 1500) | (count < 3),
        ),
    ],
    ids=["streaks", "valleys", "take_while"],
)
def test_run_detection_is_independent_of_slicing(request, events, find):
    expected = find(events).toArrow()
    request.getfixturevalue("tiny_slices")
    assert expected.num_rows > 0
    assert_same_rows(find(events), expected)


def test_increasing_runs_are_independent_of_micro_batching(events):
    assert_same_rows(
        run_streaming_match(
            events, lambda batch_events: find_increasing_runs(batch_events, "value")
        ),
        find_increasing_runs(events, "value"),
    )


def test_skip_to_missing_step_raises_when_required(events):
    steps = [one("x", letter("a")), optional("y", letter("b"))]
    with pytest.raises(Exception, match="cannot skip to step y"):
        find_preferred_matches(
            events, steps, {"strict": skip_to_first("y", required=True)}
        ).collect()


def test_rejects_invalid_patterns(events):
    with pytest.raises(ValueError, match="not optional"):
        find_preferred_matches(events, [optional("x", letter("a"))], SKIP_STRATEGIES)
    with pytest.raises(ValueError, match="upper limit"):
        find_all_matches(events, [repeat("x", letter("a"))])
    with pytest.raises(ValueError, match="never take"):
        repeat("x", letter("a"), least=3, most=2)


def test_mixed_contiguity_pattern_matches_brute_force(events):
    pattern = (
        Pattern.begin("w", letter("a"), at_least=2)
        .next("x", letter("b", "c"))
        .followed_by_any("y", letter("b"), at_least=1)
        .followed_by(
            "z",
            letter("a", "b", "c"),
            given=F.col("z.letter") != F.col("x.letter"),
            reads=["x"],
        )
    )
    expected = []
    for key, text in TEXTS.items():
        for wx_match in filter(
            None,
            (re.compile("a{2,}+[bc]").match(text, pos) for pos in range(len(text))),
        ):
            for y_match in filter(
                None,
                (
                    re.compile("b+").match(text, pos)
                    for pos in range(wx_match.end(), len(text))
                ),
            ):
                z_match = re.compile(f"[^-{wx_match[0][-1]}]").search(
                    text, y_match.end(), wx_match.start() + 16
                )
                expected += (
                    [
                        (
                            key,
                            wx_match.start(),
                            y_match.start(),
                            len(y_match[0]),
                            z_match.start(),
                        )
                    ]
                    if z_match
                    else []
                )
    matches_df = pattern.matches(events, within_ms=16)
    assert len(expected) > 20
    assert_same_rows(
        matches_df.select(
            "key", *map(place_of, map(F.col, "wy")), "y.count", place_of(F.col("z"))
        ),
        expected,
    )
