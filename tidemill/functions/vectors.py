"""Dense vectors as ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.columns import ColumnLike, is_true
from tidemill.functions.numbers import is_finite


def is_valid_vector(vector: ColumnLike, dimensions: int) -> Column:
    """Check that the vector has exactly ``dimensions`` elements, all finite and non-null."""
    return (F.size(vector) == dimensions) & F.forall(
        vector, lambda value: is_true(is_finite(value))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def add(left: ColumnLike, right: ColumnLike) -> Column:
    return F.zip_with(left, right, lambda a, b: a + b)


def subtract(left: ColumnLike, right: ColumnLike) -> Column:
    return F.zip_with(left, right, lambda a, b: a - b)


def scale(vector: ColumnLike, factor: Column | float) -> Column:
    """Multiply the vector by ``factor``, which is evaluated once per vector rather than once per element."""
    return F.zip_with(
        vector,
        F.array_repeat(F.lit(factor), F.size(vector)),
        lambda value, scalar: value * scalar,
    )


def dot(left: ColumnLike, right: ColumnLike) -> Column:
    return _array_sum(F.zip_with(left, right, lambda a, b: a * b))


def l1_norm(vector: ColumnLike) -> Column:
    return _array_sum(F.transform(vector, lambda value: F.abs(value)))


def l2_norm(vector: ColumnLike) -> Column:
    return F.sqrt(_array_sum(F.transform(vector, lambda value: value * value)))


def max_norm(vector: ColumnLike) -> Column:
    return F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))


def normalize(vector: ColumnLike) -> Column:
    """Scale the vector to unit L2 norm. A zero vector is returned unchanged."""
    return scale(
        vector, F.coalesce(F.try_divide(F.lit(1.0), l2_norm(vector)), F.lit(1.0))
    )


def euclidean_distance(left: ColumnLike, right: ColumnLike) -> Column:
    return l2_norm(subtract(left, right))


def cosine_distance(left: ColumnLike, right: ColumnLike) -> Column:
    """Return one minus the cosine similarity, or 0 if either input is a zero vector."""
    norm_product = l2_norm(left) * l2_norm(right)
    return F.when(norm_product == 0, 0.0).otherwise(1 - dot(left, right) / norm_product)
