"""Standard SQL map operations that Spark does not provide."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.columns import ColumnLike


def maps_equal(left: ColumnLike, right: ColumnLike) -> Column:
    """Check whether two maps have the same entries or are both null. Spark does not support map equality."""
    return F.sort_array(F.map_entries(left)).eqNullSafe(
        F.sort_array(F.map_entries(right))
    )
