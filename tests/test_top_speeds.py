"""Tests for top speeds on dense, out-of-order readings, covering ties, late rows and window boundaries."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows
from tidemill.jobs.cars.speed import top_speed_windows
from tidemill.streaming.options import StreamOptions

COLUMNS = {
    "seq": pa.int64(),
    "car_id": pa.int64(),
    "reading_no": pa.int64(),
    "speed": pa.int32(),
    "odometer": pa.float64(),
    "ts": pa.timestamp("ms"),
}


def reference_top_speeds(readings, metres, span_ms):
    history, baselines = defaultdict(list), {}
    for seq, car_id, _, speed, odometer, time_ms in readings:
        history[car_id].append((time_ms, speed, seq))
        if odometer - baselines.setdefault(car_id, odometer) > metres:
            baselines[car_id], cutoff_ms = odometer, max(history[car_id])[0] - span_ms
            top_speed, negated_seq = max(
                (row_speed, -row_seq)
                for row_ms, row_speed, row_seq in history[car_id]
                if row_ms > cutoff_ms
            )
            yield seq, car_id, top_speed, -negated_seq


@pytest.mark.parametrize(("metres", "span_ms"), [(0.3, 40), (0.0, 1)])
def test_matches_reference_implementation(spark, tmp_path, metres, span_ms):
    randint = random.Random(5).randint
    readings = [
        (
            seq,
            randint(1, 2),
            seq,
            randint(0, 30),
            (seq + randint(-9, 9)) * 0.1,
            seq - 200 - randint(0, 1) * randint(0, 60),
        )
        for seq in range(600)
    ]
    table = pa.table(
        list(map(list, zip(*readings, strict=True))), schema=pa.schema(COLUMNS)
    )
    pq.write_table(table, tmp_path / "car_readings.parquet")
    reports_df = top_speed_windows(
        spark,
        str(tmp_path),
        metres=metres,
        span_ms=span_ms,
        stream=StreamOptions(batches=3),
    )
    assert_same_rows(reports_df, reference_top_speeds(readings, metres, span_ms))


def test_rejects_negative_distance(spark, tmp_path):
    with pytest.raises(ValueError, match="not negative"):
        top_speed_windows(spark, str(tmp_path), metres=-1)
