"""Bloom filter pruning that keeps texts out of a shuffle when there are too many join keys to broadcast.

The keys are aggregated into a blocked Bloom filter, where each key sets a few bits in one 64-bit word. The words form a
table sized up front from the broadcast limit, which covers about twenty times as many keys as could be broadcast.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.plans.sizing import get_max_broadcast_bytes

_BYTES_PER_WORD = 32
_BITS_PER_KEY = 3
_BIT_INDEX_WIDTH = 6
# At this load the false positive rate is about 25%. Much beyond it, the filter is not worth the second scan.
_MAX_KEYS_PER_WORD = 20


class BloomSplit(NamedTuple):
    """Rows that may match a key (``suspects``) and rows that definitely do not (``others``)."""

    suspects: DataFrame
    others: DataFrame


def split_by_bloom_filter(df: DataFrame, keys_df: DataFrame) -> BloomSplit:
    """Split ``df``, without shuffling it, using a Bloom filter of the materialized single-column ``keys_df``.

    If there are too many keys, all rows are returned as possible matches.
    """
    num_words = get_max_broadcast_bytes(df.sparkSession) // _BYTES_PER_WORD
    if keys_df.count() >= _MAX_KEYS_PER_WORD * num_words:
        return BloomSplit(df, df.limit(0))

    key_hash = F.xxhash64(*keys_df.columns)
    *bit_hashes, word_hash = (
        F.shiftrightunsigned(key_hash, _BIT_INDEX_WIDTH * i)
        for i in range(_BITS_PER_KEY + 1)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_hash % 64)
            for bit_hash in bit_hashes
        ),
    )
    bloom_df = keys_df.groupBy((word_hash % num_words).alias("bloom_word")).agg(
        F.bit_or(mask).alias("bloom_bits")
    )
    probed_df = df.join(
        F.broadcast(bloom_df), word_hash % num_words == F.col("bloom_word"), "left"
    )
    might_contain = F.col("bloom_bits").bitwiseAND(mask).eqNullSafe(mask)
    return BloomSplit(
        *(
            probed_df.where(condition).select(*df.columns)
            for condition in (might_contain, ~might_contain)
        )
    )
