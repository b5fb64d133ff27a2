"""Numeric functions for exact monetary amounts, finiteness checks and deterministic random numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.columns import ColumnLike, as_column

_DOUBLE_BITS = 53


def is_finite(value: ColumnLike) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), null for null, and true otherwise."""
    return F.abs(value) < math.inf


def round_to_cents(amount: ColumnLike) -> Column:
    """Round a double to cents, half away from zero, returning a decimal so that sums are exact."""
    return as_column(amount).cast("decimal(28,2)")


def truncating_div(dividend: ColumnLike, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def floor_div(dividend: ColumnLike, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding down, with full 64-bit precision."""
    dividend = as_column(dividend)
    return truncating_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def count_pairs(count: ColumnLike) -> Column:
    """Return the number of unordered pairs among ``count`` items."""
    count = as_column(count)
    return truncating_div(count * (count - 1), 2)


def seeded_uniform(seed: int, *key_cols: ColumnLike) -> Column:
    """Return a uniform random number in [0, 1) that depends only on the seed and the row's key columns.

    ``rand`` also depends on the partitioning, so a retried stage can produce different values.
    """
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key_cols), 64 - _DOUBLE_BITS
    ) / float(1 << _DOUBLE_BITS)


def seeded_integer(seed: int, bound: Column | int, *key_cols: ColumnLike) -> Column:
    """Return a random integer from 0 to ``bound - 1``, deterministic like ``seeded_uniform``."""
    return F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(bound))


def seeded_poisson(seed: int, mean: float, *key_cols: ColumnLike) -> Column:
    """Draw a deterministic Poisson-distributed count using inverse transform sampling."""
    if mean < 0:
        raise ValueError(f"a mean must not be negative, not {mean}")
    if mean == 0:
        return F.lit(0)
    uniform = seeded_uniform(seed, *key_cols)
    max_count = math.ceil(mean + 9 * math.sqrt(mean) + 9)
    cdf = math.exp(-mean)
    sample = F.when(uniform < cdf, 0)
    for count in range(1, max_count):
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        sample = sample.when(uniform < cdf, count)
    return sample.otherwise(max_count)
