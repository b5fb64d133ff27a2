"""Stream-stream joins beyond the inner and watermarked equi-joins that Spark supports natively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import is_true, all_not_null
from tidemill.functions.temporal import epoch_ms
from tidemill.operators.changelog import SIGN_COLUMN, as_additions
from tidemill.operators.joins import (
    AsOfJoinSpec,
    IntervalJoinSpec,
    asof_join,
    interval_join,
    join_valid_versions,
    with_validity_period,
)
from tidemill.operators.ranking import last_per_key
from tidemill.plans.sizing import fits_broadcast
from tidemill.plans.tiles import tiled_join
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.ordered import buffer_until_watermark
from tidemill.streaming.updating import snapshot_to_changelog


def _update_version_state(
    batch: MicroBatch, versions_df: DataFrame, spec: AsOfJoinSpec, name: str
) -> DataFrame:
    """Return the versions visible to this batch, and evict superseded versions from the next batch's state."""
    all_versions_df = batch.cache(
        batch.with_state(
            name, versions_df.where(all_not_null(*spec.keys, spec.version_time))
        )
    )
    is_before_watermark = batch.has_passed(epoch_ms(spec.version_time))
    latest_df = last_per_key(
        all_versions_df.where(is_before_watermark),
        spec.keys,
        [spec.version_time, spec.version_order],
    )
    batch.carry_over(
        name, latest_df.unionByName(all_versions_df.where(~is_before_watermark))
    )
    return all_versions_df


def temporal_join(
    batch: MicroBatch,
    df: DataFrame,
    versions_df: DataFrame,
    spec: AsOfJoinSpec,
    name: str = "temporal",
) -> DataFrame:
    """Run an inner as-of join, buffering each row until all versions at or before its event time have arrived.

    While the versions fit in a broadcast, their validity periods are broadcast to avoid shuffling the rows.
    """
    ready_df = buffer_until_watermark(
        batch,
        df.where(all_not_null(*spec.keys, spec.time)),
        epoch_ms(spec.time),
        f"{name}_rows",
    )
    all_versions_df = _update_version_state(
        batch, versions_df, spec, f"{name}_versions"
    )
    if fits_broadcast(all_versions_df):
        return join_valid_versions(
            ready_df,
            batch.cache(with_validity_period(all_versions_df, spec)),
            spec.time,
            spec.keys,
        )
    return asof_join(ready_df, all_versions_df, spec)


def get_validity_periods(
    batch: MicroBatch,
    versions_df: DataFrame,
    spec: AsOfJoinSpec,
    name: str = "versions",
) -> DataFrame:
    """Return the versions visible to the rows released in this batch, with ``with_validity_period`` applied."""
    return batch.cache(
        with_validity_period(
            _update_version_state(batch, versions_df, spec, name), spec
        )
    )


def bounded_join(
    batch: MicroBatch,
    left: DataFrame,
    right: DataFrame,
    spec: IntervalJoinSpec,
    how: str = "inner",
    name: str = "interval",
) -> DataFrame:
    """Run an append-only ``inner``, ``left``, ``right`` or ``full`` interval join.

    A row is finalized once the watermark passes the latest event time it could match, and is evicted
    from state once all its possible matches are finalized. Spark's native stream-stream join would
    compare each row of a hot key with all buffered rows of that key in a single task.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unknown kind of join {how!r}")
    left_ready_df, left_buffered_df = _buffer_join_side(
        batch, left, spec, f"{name}_left"
    )
    right_ready_df, right_buffered_df = _buffer_join_side(
        batch, right, spec.mirrored(), f"{name}_right"
    )
    joined_df = interval_join(
        left_ready_df,
        right_buffered_df,
        spec,
        "left" if how in ("left", "full") else "inner",
    )
    if how in ("right", "full"):
        unmatched_df = interval_join(
            right_ready_df, left_buffered_df, spec.mirrored(), "anti"
        )
        joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df


def _buffer_join_side(
    batch: MicroBatch, df: DataFrame, spec: IntervalJoinSpec, name: str
) -> tuple[DataFrame, DataFrame]:
    """Buffer the left side of ``spec``, and return the rows finalized in this batch and all buffered rows."""
    buffered_df = batch.with_state(name, df)
    can_match = all_not_null(*spec.keys, spec.left_time)
    finalize_at_ms = epoch_ms(spec.left_time) + max(spec.upper_ms, 0)
    batch.carry_over(
        name,
        buffered_df.where(
            can_match & ~batch.has_passed(finalize_at_ms + max(-spec.lower_ms, 0))
        ),
    )
    return (
        buffered_df.where(
            ~can_match
            | (batch.has_passed(finalize_at_ms) & ~batch.had_passed(finalize_at_ms))
        ),
        buffered_df,
    )


def unbounded_join(
    batch: MicroBatch,
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    how: str = "inner",
    name: str = "join",
) -> DataFrame:
    """Return this batch's changelog for an ``inner``, ``left``, ``right`` or ``full`` join.

    Rows match on the join keys and ``condition``, with no time bound. An unmatched row on an outer side
    is emitted padded with nulls, then retracted when its first match arrives; matched rows are never
    retracted. The two sides must not share column names other than the join keys.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unknown kind of join {how!r}")
    sides = {"left": left, "right": right}
    old_dfs = {
        side: batch.accumulated(f"{name}_{side}", like=df) for side, df in sides.items()
    }
    new_dfs = {
        side: batch.accumulate(f"{name}_{side}", df) for side, df in sides.items()
    }
    matched_df = tiled_join(
        new_dfs["left"], old_dfs["right"].unionByName(new_dfs["right"]), keys, condition
    )
    matched_df = matched_df.unionByName(
        tiled_join(old_dfs["left"], new_dfs["right"], keys, condition)
    )
    changelog_df = as_additions(matched_df)
    for side, other_side in (("left", "right"), ("right", "left")):
        if how in (side, "full"):
            state_name = f"{name}_{side}_padded"
            other_df = old_dfs[other_side].unionByName(new_dfs[other_side])
            unmatched_df = tiled_join(
                batch.with_state(state_name, new_dfs[side]),
                other_df,
                keys,
                condition,
                "anti",
            )
            changelog_df = changelog_df.unionByName(
                snapshot_to_changelog(batch, unmatched_df, state_name),
                allowMissingColumns=True,
            )
    return changelog_df


def membership_join(
    batch: MicroBatch,
    df: DataFrame,
    members_df: DataFrame,
    keys: Sequence[str],
    was_member: Column,
    is_member: Column,
    how: str = "semi",
    name: str = "candidates",
) -> DataFrame:
    """Return this batch's changelog for a ``semi`` or ``anti`` join against a changing set of keys.

    ``members_df`` has one row per key, on which ``was_member`` and ``is_member`` give the key's membership
    before and after this batch. Rows from earlier batches are added or retracted when that membership changes.
    """
    if how not in ("semi", "anti"):
        raise ValueError(f"a membership join is semi or anti, not {how!r}")
    delta = is_true(is_member).cast("int") - is_true(was_member).cast("int")
    changed_keys_df = members_df.select(
        *keys, (delta if how == "semi" else -delta).alias(SIGN_COLUMN)
    ).where(F.col(SIGN_COLUMN) != 0)
    updates_df = batch.accumulated(name, like=df).join(changed_keys_df, list(keys))
    new_df = batch.accumulate(name, df).join(
        members_df.where(is_member).select(*keys), list(keys), how
    )
    return as_additions(new_df).unionByName(updates_df).select(*df.columns, SIGN_COLUMN)
