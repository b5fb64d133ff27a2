"""Single-pass column profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from tidemill.functions.columns import make_struct
from tidemill.functions.numbers import is_finite


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null counts and, where applicable, summary statistics.

    Statistics cover finite values for numeric columns and lengths for string columns. ``special_count``
    counts NaN or infinite numbers, empty strings, and true booleans.
    """
    profiles = F.array(*[_profile_column(field) for field in df.schema])
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def _profile_column(field: StructField) -> Column:
    value = F.col(field.name)
    is_special = F.lit(False)
    stat_value = F.lit(None).cast("double")
    variance = F.lit(None).cast("double")
    if isinstance(field.dataType, NumericType):
        is_special = ~is_finite(value.cast("double"))
        stat_value = F.when(~is_special, value.cast("double"))
        variance = F.var_samp(stat_value)
    elif isinstance(field.dataType, StringType):
        is_special = value == ""
        stat_value = F.length(value).cast("double")
    elif isinstance(field.dataType, BooleanType):
        is_special = value
    return make_struct(
        column_name=F.lit(field.name),
        null_count=F.count_if(value.isNull()),
        non_null_count=F.count(value),
        special_count=F.count_if(is_special),
        min_value=F.min(stat_value),
        max_value=F.max(stat_value),
        mean_value=F.avg(stat_value),
        sample_variance=variance,
    )
