from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tidemill.llm import tallies
from tidemill.llm.tallies import (
    HashAggregation,
    map_with_totals,
    matches,
    make_combiner,
    unpack,
)


@pytest.mark.parametrize(
    ("row_count", "portion_entries"), [(0, 10), (60, 10), (60, 10_000)]
)
def test_joins_global_counts_of_repeated_hashes_to_each_row(
    spark, monkeypatch, row_count, portion_entries
):
    monkeypatch.setattr(tallies, "PORTION_ENTRIES", portion_entries)
    rng = random.Random(1)
    rows = [
        (n % 50, [7, *rng.choices(range(-150, 150), k=9)][: n % 10])
        for n in range(row_count)
    ]

    def build_entries(batch):
        hashes, _ = unpack(batch["hashes"], 1)
        return np.hstack((hashes, np.ones_like(hashes)))

    def join_totals(batch, totals):
        hashes, counts = unpack(batch["hashes"], 1)
        hash_indices, total_indices = matches(hashes[:, 0], totals)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        return {
            "doc_id": doc_ids[hash_indices],
            "hash": totals[total_indices, 0],
            "uses": totals[total_indices, 1],
        }

    packed_rows = [
        (doc_id, len(hashes), np.array(hashes, "<i8").tobytes())
        for doc_id, hashes in rows
    ]
    input_df = spark.createDataFrame(
        packed_rows, "doc_id long, size long, hashes binary"
    )
    aggregation = HashAggregation(
        2, build_entries, make_combiner(np.add), lambda totals: totals[:, 1] > 1
    )
    result_df = map_with_totals(
        input_df,
        F.col("size"),
        aggregation,
        join_totals,
        "doc_id long, hash long, uses long",
    )
    hash_counts = Counter(value for _, hashes in rows for value in hashes)
    assert_same_rows(
        result_df,
        [
            (doc_id, value, hash_counts[value])
            for doc_id, hashes in rows
            for value in hashes
            if hash_counts[value] > 1
        ],
    )
