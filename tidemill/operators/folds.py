"""Aggregates with mergeable partial results, so that a group can be split up and aggregated in parts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AssociativeAggregate:
    """An associative aggregate that ignores nulls and returns null if there are no non-null values.

    ``aggregate`` reduces values or partial results; ``merge`` combines an earlier and a later partial
    result. ``pick`` is set for order-dependent aggregates, and selects a value by an explicit sort key.
    """

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    pick: Callable[[Column, Column], Column] | None = None

    def of_group(self, value: Column, sort_key: Column) -> Column:
        """Aggregate an unsorted group, using ``sort_key`` if the aggregate is order-dependent."""
        if self.pick is None:
            return self.aggregate(value)
        return self.pick(value, F.when(value.isNotNull(), sort_key))

    def reversed(self) -> AssociativeAggregate:
        """Return the aggregate that gives the same result over rows in reverse order."""
        return {FIRST: LAST, LAST: FIRST}.get(self, self)


SUM = AssociativeAggregate(
    F.sum, lambda earlier, later: F.coalesce(earlier + later, earlier, later)
)
MIN = AssociativeAggregate(F.min, F.least)
MAX = AssociativeAggregate(F.max, F.greatest)
FIRST = AssociativeAggregate(
    lambda value: F.first(value, ignorenulls=True), F.coalesce, F.min_by
)
LAST = AssociativeAggregate(
    lambda value: F.last(value, ignorenulls=True),
    lambda earlier, later: F.coalesce(later, earlier),
    F.max_by,
)


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, AssociativeAggregate]
) -> DataFrame:
    """Aggregate each named column per key, preserving its name and type so the results can be re-aggregated."""
    if any(agg.pick for agg in aggregates.values()):
        raise ValueError(
            "FIRST and LAST need an order; use MIN or MAX of a struct that starts with it"
        )
    dtypes = dict(df.dtypes)
    return df.groupBy(*keys).agg(
        *[
            agg.aggregate(F.col(name)).cast(dtypes[name]).alias(name)
            for name, agg in aggregates.items()
        ]
    )
