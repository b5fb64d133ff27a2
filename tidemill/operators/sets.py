"""Count-based set and multiset operations. Unlike Spark's built-ins, these also work on streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import indicator, make_struct, explode_when

# Number of copies of a row that each operation keeps, given the row's left and right counts.
COPIES_BY_OPERATION: dict[str, Callable[[Column, Column], Column]] = {
    "union_all": lambda left, right: left + right,
    "union": lambda left, right: indicator(left + right > 0),
    "intersect_all": F.least,
    "intersect": lambda left, right: indicator((left > 0) & (right > 0)),
    "except_all": lambda left, right: F.greatest(left - right, F.lit(0)),
    "except": lambda left, right: indicator((left > 0) & (right == 0)),
}


def count_rows_per_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row with its ``left_count`` and ``right_count``. Columns are matched by position."""
    if [field.dataType for field in left.schema] != [
        field.dataType for field in right.schema
    ]:
        raise ValueError(
            f"set operations need equal column types, not {left.dtypes} and {right.dtypes}"
        )
    union_df = left.withColumn("_is_left", F.lit(True)).union(
        right.withColumn("_is_left", F.lit(False))
    )
    is_left = F.col("_is_left")
    return union_df.groupBy(*left.columns).agg(
        F.count_if(is_left).alias("left_count"),
        F.count_if(~is_left).alias("right_count"),
    )


def apply_set_operations(counts_df: DataFrame, *operations: str) -> DataFrame:
    """Return the rows of each ``set_operation`` with their ``copies``, given the output of ``count_rows_per_side``."""
    results = []
    for operation in operations:
        copies = COPIES_BY_OPERATION[operation](
            F.col("left_count"), F.col("right_count")
        )
        results.append(
            (copies > 0, make_struct(set_operation=F.lit(operation), copies=copies))
        )
    value_cols = counts_df.drop("left_count", "right_count").columns
    return counts_df.select(*value_cols, explode_when(*results)).select(
        "set_operation", *value_cols, "copies"
    )
