"""Edge-case tests for column functions. The malformed strings are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemill.functions import aggregates, numbers, temporal, text, vectors
from tidemill.functions.json import parse_object
from tidemill.operators.windows import assign_count_windows, in_sliding_window


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate(function, values, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in values], f"x {data_type}"
        ).coalesce(1)
        return [row[0] for row in df.select(function("x")).collect()]

    return evaluate


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("\\\n\r\0﻿nr0x5cuNfe", max_size=12), min_size=40))
def test_escape_line_round_trips_any_text(evaluate, texts):
    results = evaluate(
        lambda x: F.array(text.escape_line(x), text.unescape_line(text.escape_line(x))),
        texts,
    )
    assert [unescaped for _, unescaped in results] == texts
    assert not any(set(line) & set("\n\r\0") for line, _ in results)


def test_csv_field_parsing_is_strict(evaluate):
    cases = {
        'a,"b,""c"""': ["a", 'b,"c"'],
        ',""': [None, None],
        " , ": [" ", " "],
        'a"b,c': None,
        '"a"b,c': None,
        "a": None,
    }
    assert evaluate(lambda x: text.parse_csv_fields(x, 2), cases) == list(
        cases.values()
    )


def test_integer_parsing_is_strict(evaluate):
    cases = {
        "-2147483648": -(2**31),
        "007": 7,
        "2147483648": None,
        "+1": None,
        "1\n": None,
        "1.0": None,
        "٣": None,
    }
    assert evaluate(text.parse_integer, cases) == list(cases.values())


def test_parse_object_accepts_only_a_single_json_object(evaluate):
    cases = {
        ' {"a":1,"a":2} ': '{"a":2}',
        "{}{}": None,
        "{},1": None,
        "{}]": None,
        "[{}]": None,
        "{'a':1}": None,
        "": None,
    }
    assert evaluate(lambda x: F.to_json(parse_object(x)), cases) == list(cases.values())


def test_window_start_with_offset(evaluate):
    starts = evaluate(
        lambda x: temporal.epoch_ms(
            temporal.window_start(temporal.from_epoch_ms(x), 7, 3)
        ),
        [1, 2, 3, 9, 10],
        "long",
    )
    assert starts == [-4, -4, 3, 3, 10]


def test_windows_with_gaps(evaluate):
    assert evaluate(
        lambda x: in_sliding_window(temporal.from_epoch_ms(x), 2, 5),
        [-4, -1, 0, 2],
        "long",
    ) == [True, False, True, False]
    assert evaluate(lambda x: assign_count_windows(x, 2, 3), [1, 2, 3, 4], "long") == [
        [0],
        [0],
        [],
        [1],
    ]


def test_calendar_boundaries(evaluate):
    timestamps = [datetime(2000, 12, 31, 23, 59, 59, 1000), datetime(2001, 1, 1)]
    assert evaluate(temporal.millennium, timestamps, "timestamp_ntz") == [2, 3]
    assert (
        evaluate(
            lambda x: temporal.ceil_time(x, "quarter"), timestamps, "timestamp_ntz"
        )
        == [timestamps[1]] * 2
    )
    assert evaluate(
        lambda x: temporal.format_time(x, "day '%d' %s.%f"),
        timestamps[:1],
        "timestamp_ntz",
    ) == ["day '31' 59.001000"]


def test_floor_div_is_exact(evaluate):
    values = [-7, -6, 0, 2**63 - 1]
    assert evaluate(lambda x: numbers.floor_div(x, 3), values, "long") == [
        value // 3 for value in values
    ]


@pytest.mark.parametrize(("amount", "cents"), [(-2.675, "-2.68"), (1e20, "1e20")])
def test_round_to_cents_handles_negative_and_large_amounts(spark, amount, cents):
    df = spark.createDataFrame([(amount,)] * 2, "x double")
    assert df.agg(F.sum(numbers.round_to_cents("x"))).first()[0] == 2 * Decimal(cents)


def test_poisson_samples_have_expected_mean_and_variance(spark):
    sample = numbers.seeded_poisson(5, 3.0, "id")
    assert tuple(
        spark.range(50_000).agg(F.avg(sample), F.var_pop(sample)).first()
    ) == pytest.approx((3, 3), abs=0.1)


def test_vector_arithmetic(evaluate):
    def evaluate_on_vectors(function):
        return evaluate(function, [[3.0, -4.0], [0.0, 0.0]], "array<double>")

    assert evaluate_on_vectors(vectors.normalize) == [
        pytest.approx([0.6, -0.8]),
        [0.0, 0.0],
    ]
    assert evaluate_on_vectors(lambda x: vectors.add(x, x))[0] == [6.0, -8.0]
    assert evaluate_on_vectors(
        lambda x: vectors.cosine_distance(x, F.lit([4.0, 3.0]))
    ) == [1.0, 0.0]


def test_arg_max_breaks_ties_by_earliest_row(spark):
    df = spark.createDataFrame(
        [(4, 1), (2, 1), (3, 9), (5, 9), (1, None)], "seq long, value int"
    )
    assert df.agg(aggregates.arg_max("seq", "value", "seq")).first()[0] == 3
