"""Batch and streaming linear regression, solved in closed form from mergeable sums without gradient descent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import is_true, indicator, or_zero, make_struct
from tidemill.functions.numbers import is_finite
from tidemill.operators.folds import MAX, MIN, SUM
from tidemill.operators.ordered import preceding_agg
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.ordered import with_stateful_window_functions


def fit_linear_regression(df: DataFrame, x: str, y: str) -> DataFrame:
    """Fit a least-squares line and return one row with ``intercept``, ``slope``, ``point_count`` and ``rmse``.

    The coefficients and RMSE are null if there are fewer than two distinct x values. The RMSE is computed in a
    second pass, since deriving it from the variances suffers catastrophic cancellation when the fit is close.
    """
    training_df = df.where(is_finite(x) & is_finite(y))
    coefficients = F.when(
        F.min(x) < F.max(x),
        make_struct(intercept=F.regr_intercept(y, x), slope=F.regr_slope(y, x)),
    )
    intercept, slope = (
        F.lit(value).cast("double")
        for value in training_df.agg(coefficients).first()[0] or (None, None)
    )
    residual = F.col(y) - (intercept + slope * F.col(x))
    return training_df.agg(
        intercept.alias("intercept"),
        slope.alias("slope"),
        F.count("*").alias("point_count"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
    )


def predict_prequential(
    batch: MicroBatch,
    df: DataFrame,
    x: str,
    y: str,
    arrival_col: str,
    min_points: int,
    state_name: str = "line",
) -> DataFrame:
    """Return each point with a finite x, with a ``prediction`` from a line fitted to the preceding points.

    ``trained_on`` counts the preceding points whose x and y are both finite. The model state is their running
    sums, taken relative to the first training point so that a large offset does not cause loss of precision.
    """
    valid_df = df.where(is_finite(x))
    is_trainable = is_true(is_finite(y))
    if state_name not in batch.values and (
        first_point := valid_df.where(is_trainable)
        .orderBy(arrival_col)
        .select(x, y)
        .first()
    ):
        batch.values[state_name] = list(first_point)
    origin_x, origin_y = batch.values.get(state_name, (0.0, 0.0))
    dx = F.when(is_trainable, F.col(x) - origin_x)
    dy = F.when(is_trainable, F.col(y) - origin_y)
    sum_terms = {
        "_n": indicator(is_trainable),
        "_x": dx,
        "_y": dy,
        "_xx": dx * dx,
        "_xy": dx * dy,
    }
    sum_aggs = {
        column: preceding_agg(SUM, value) for column, value in sum_terms.items()
    }
    range_aggs = {"_lowest": preceding_agg(MIN, dx), "_highest": preceding_agg(MAX, dx)}
    stats_df = with_stateful_window_functions(
        batch, valid_df, [], [arrival_col], sum_aggs | range_aggs, state_name
    )

    count, sum_x, sum_y, sum_xx, sum_xy = (F.col(column) for column in sum_terms)
    slope = F.try_divide(sum_xy - sum_x * sum_y / count, sum_xx - sum_x * sum_x / count)
    prediction = (
        origin_y + sum_y / count + slope * (F.col(x) - origin_x - sum_x / count)
    )
    is_ready = (count >= min_points) & (F.col("_lowest") < F.col("_highest"))
    return stats_df.select(
        *df.columns,
        or_zero(count).alias("trained_on"),
        F.when(is_ready, prediction).alias("prediction"),
    )
