"""Small helpers for writing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with three-valued AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with three-valued OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: ColumnLike) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown and keeps NaN."""
    return all_of(as_column(column).isNotNull() for column in columns)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def or_zero(value: ColumnLike) -> Column:
    return F.coalesce(as_column(value), F.lit(0))


def sum_or_zero(value: ColumnLike) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return or_zero(F.sum(value))


def indicator(condition: Column | bool = True) -> Column:
    """Return 1 if the condition is true and 0 otherwise, as a long that can be summed into partial counts."""
    return is_true(F.lit(condition)).cast("long")


def long_array(values: Iterable[int | None]) -> Column:
    """Build an ``array<long>`` literal in a single call, regardless of its length."""
    sql_literals = ", ".join(
        "null" if value is None else f"{value}L" for value in values
    )
    return F.expr(f"cast(array({sql_literals}) as array<long>)")


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression only once per row. Use it as a top-level column in a ``select``.

    The optimizer inlines a projected expression into every filter that references it. Wrapping the
    expression in a generator acts as an optimization barrier.
    """
    return F.explode(F.array(value))


def explode_when(*cases: tuple[Column, Column]) -> Column:
    """Generate one row for each ``(condition, struct)`` pair whose condition is true."""
    return F.inline(
        F.array_compact(F.array(*[F.when(condition, row) for condition, row in cases]))
    )


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])
