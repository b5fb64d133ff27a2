"""Joins that Spark has no native operator for, implemented as equi-joins or sorts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import all_of, all_not_null
from tidemill.functions.numbers import floor_div
from tidemill.functions.temporal import epoch_ms
from tidemill.operators.folds import LAST
from tidemill.operators.ordered import OrderedRows, lead, running_agg
from tidemill.plans.sizing import fits_broadcast
from tidemill.plans.tiles import tiled_join

VALID_FROM = "valid_from_ms"
VALID_TO = "valid_to_ms"

_MAX_TIME_MS = 2**62
_GRID_BITS = 3


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: Collection[str] = (),
) -> DataFrame:
    """Join on columns of the same name, using null-safe equality only for the keys in ``null_safe``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if key in null_safe
            else F.col(key) == F.col(alias)
        )
        for key, alias in right_aliases.items()
    ]
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), all_of(conditions), how
    )
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


@dataclass(frozen=True)
class IntervalJoinSpec:
    """Interval join condition: ``keys`` are equal and the right time minus the left time is within the bounds.

    Both bounds are inclusive; adjust a bound by one millisecond to make it exclusive. The two sides must
    not share any column names other than the join keys.
    """

    keys: Sequence[str]
    left_time: str
    right_time: str
    lower_ms: int
    upper_ms: int

    def __post_init__(self) -> None:
        if self.lower_ms > self.upper_ms:
            raise ValueError(
                f"the lower bound {self.lower_ms} lies above the upper bound {self.upper_ms}"
            )

    def mirrored(self) -> IntervalJoinSpec:
        """Return the equivalent condition with the left and right sides swapped."""
        return IntervalJoinSpec(
            self.keys, self.right_time, self.left_time, -self.upper_ms, -self.lower_ms
        )


def interval_join(
    left: DataFrame, right: DataFrame, spec: IntervalJoinSpec, how: str = "inner"
) -> DataFrame:
    """Perform an ``inner``, ``left``, ``right``, ``full``, ``semi`` or ``anti`` join on a time interval.

    Timestamps are bucketed by the interval length, and the bucket is added to the join key. This spreads
    a hot key across time buckets and limits comparisons to rows that are close enough in time to be candidates.
    """
    if how == "right":
        return interval_join(right, left, spec.mirrored(), "left")
    if how == "full":
        unmatched_right_df = interval_join(right, left, spec.mirrored(), "anti")
        return interval_join(left, right, spec, "left").unionByName(
            unmatched_right_df, allowMissingColumns=True
        )

    bucket_width_ms = spec.upper_ms - spec.lower_ms + 1
    left_ms = epoch_ms(spec.left_time)
    right_ms = epoch_ms(spec.right_time)
    bucket_bounds = [
        floor_div(right_ms - bound, bucket_width_ms)
        for bound in (spec.upper_ms, spec.lower_ms)
    ]
    bucketed_left_df = left.withColumn("_bucket", floor_div(left_ms, bucket_width_ms))
    bucketed_right_df = right.withColumn(
        "_bucket", F.explode(F.sequence(*bucket_bounds))
    )
    is_in_interval = (right_ms - left_ms).between(spec.lower_ms, spec.upper_ms)
    return tiled_join(
        bucketed_left_df,
        bucketed_right_df,
        [*spec.keys, "_bucket"],
        is_in_interval,
        how,
    ).drop("_bucket")


@dataclass(frozen=True)
class AsOfJoinSpec:
    """As-of join condition: a row matches its key's version with the latest ``version_time`` at or before ``time``.

    Ties are broken by the highest integer ``version_order``. The two sides must not share any column
    names other than the join keys.
    """

    keys: Sequence[str]
    time: str
    version_time: str
    version_order: str


def asof_join(
    df: DataFrame, versions_df: DataFrame, spec: AsOfJoinSpec, how: str = "inner"
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join of each row with the version that was valid at its time.

    Rows and versions are unioned into one timeline per key, and the latest version is forward-filled.
    No row-version pairs are generated, so many versions of a hot key cost no more than many rows.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"an as-of join is inner or left, not {how!r}")
    value_cols = [column for column in versions_df.columns if column not in spec.keys]
    updates_df = versions_df.where(all_not_null(*spec.keys, spec.version_time)).select(
        *spec.keys,
        F.col(spec.version_time).alias(spec.time),
        F.lit(False).alias("_reads"),
        F.col(spec.version_order).cast("long").alias("_order"),
        F.struct(*value_cols).alias("_version"),
    )
    # Probe rows are independent of each other. The hash is only a tie-breaker, so rows with equal timestamps can be sliced.
    probes_df = df.withColumns(
        {"_reads": F.lit(True), "_order": F.xxhash64(*df.columns)}
    )
    timeline_df = probes_df.unionByName(updates_df, allowMissingColumns=True)
    forward_filled = OrderedRows.by(
        timeline_df, spec.keys, [spec.time, "_reads", "_order"]
    ).add(_version=running_agg(LAST, "_version"))
    joined_df = forward_filled.rows.where("_reads")
    return (
        joined_df.where(all_not_null("_version")) if how == "inner" else joined_df
    ).select(*df.columns, "_version.*")


def with_validity_period(versions_df: DataFrame, spec: AsOfJoinSpec) -> DataFrame:
    """Add each version's validity period as ``valid_from_ms`` and ``valid_to_ms``, both inclusive."""
    valid_from_ms = epoch_ms(spec.version_time)
    ordered_versions = OrderedRows.by(
        versions_df, spec.keys, [spec.version_time, spec.version_order]
    ).add(**{VALID_TO: lead(valid_from_ms)})
    return ordered_versions.rows.withColumns(
        {
            VALID_FROM: valid_from_ms,
            VALID_TO: F.coalesce(F.col(VALID_TO) - 1, F.lit(_MAX_TIME_MS)),
        }
    )


def join_valid_versions(
    df: DataFrame, periods_df: DataFrame, time_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row on ``keys`` with the versions from ``with_validity_period`` that are valid at its time."""
    joined_df = range_join(
        df, periods_df, epoch_ms(time_col), F.col(VALID_FROM), F.col(VALID_TO), keys
    )
    return joined_df.drop(VALID_FROM, VALID_TO)


def range_join(
    points_df: DataFrame,
    ranges_df: DataFrame,
    value: Column,
    lower: Column,
    upper: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join points with the integer ranges where ``lower <= value <= upper`` and the optional ``keys`` are equal.

    Each range is assigned to the one or two bins it overlaps on a grid whose bin size is its length rounded up to
    a power of eight, and each point probes its own bin in every grid in use. This allows ranges of any length to
    be mixed. The ranges are broadcast if they are small enough, but neither side is required to be small.
    """

    def bin_index(position: Column) -> Column:
        return F.call_function("shiftright", position.cast("long"), F.col("_grid"))

    bin_bits = _GRID_BITS * F.ceil(
        F.log2(upper.cast("double") - lower + 1) / _GRID_BITS
    )
    with_grid_df = ranges_df.where(lower <= upper).withColumn(
        "_grid", F.least(bin_bits, F.lit(63)).cast("int")
    )
    # Safe to collect: there are at most 22 grids.
    grids = [grid for (grid,) in with_grid_df.select("_grid").distinct().collect()]
    binned_ranges_df = with_grid_df.withColumn(
        "_bin", F.explode(F.sequence(bin_index(lower), bin_index(upper)))
    )
    binned_points_df = points_df.withColumn(
        "_grid", F.explode(F.lit(grids).cast("array<int>"))
    ).withColumn("_bin", bin_index(value))
    join_keys = [*keys, "_grid", "_bin"]
    is_in_range = value.between(lower, upper)
    if fits_broadcast(binned_ranges_df):
        return (
            binned_points_df.join(F.broadcast(binned_ranges_df), join_keys)
            .where(is_in_range)
            .drop("_grid", "_bin")
        )
    return tiled_join(binned_points_df, binned_ranges_df, join_keys, is_in_range).drop(
        "_grid", "_bin"
    )
