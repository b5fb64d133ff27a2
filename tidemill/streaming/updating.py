"""Continuously updated streaming results: upsert tables, running totals, and aggregates with retractions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.changelog import (
    COPIES_COLUMN,
    SIGN_COLUMN,
    compute_changelog,
    consolidate_changes,
    retract_and_add,
)
from tidemill.operators.joins import join_on
from tidemill.operators.ordered import OrderedRows, lag
from tidemill.operators.ranking import last_per_key
from tidemill.plans.sizing import broadcast_if_small
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.run import StreamRun

PREVIOUS_TOTAL = "previous_total"
TOTAL = "total"


def deduplicate_keep_first(
    run: StreamRun, stream_df: DataFrame, keys: Sequence[str], arrival_col: str
) -> DataFrame:
    """Append the first row per key across the whole stream and return all output so far. Keys are compared null-safely.

    ``dropDuplicates`` keeps an arbitrary row among duplicates within a micro-batch, so this uses a stateful aggregation
    instead. A key is new if all its rows have the same read timestamp, which is constant within a micro-batch.
    """
    grouped = stream_df.withColumn("_read_at", F.current_timestamp()).groupBy(*keys)
    first_row = F.min_by(F.struct(*stream_df.columns), arrival_col)
    is_new = F.min("_read_at") == F.max("_read_at")
    deduplicated_df = (
        grouped.agg(first_row.alias("_first"), is_new.alias("_is_new"))
        .where("_is_new")
        .select("_first.*")
    )
    return _append_updates(run, deduplicated_df).drop("batch_no")


def upsert_latest(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    arrival_col: str,
    name: str = "latest",
) -> DataFrame:
    """Upsert rows into a state table that holds the latest row per key, and return the table.

    Deletes are retained as tombstones, so redelivering an older row has no effect.
    """
    return batch.merge_into(
        name, df, lambda versions_df: last_per_key(versions_df, keys, [arrival_col])
    )


def upserts_to_changelog(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    arrival_col: str,
    after_image: Column,
    name: str = "images",
) -> DataFrame:
    """Convert keyed upserts to a changelog. ``after_image`` is the key's new row as a struct, or null for a delete.

    Stored row images are looked up only for the keys in this batch.
    """
    upserts_df = df.select(*keys, arrival_col, after_image.alias("_image"))
    batch_keys_df = broadcast_if_small(upserts_df.select(*keys).distinct())
    state_df = join_on(
        batch.accumulated(name, like=upserts_df),
        batch_keys_df,
        keys,
        "semi",
        null_safe=keys,
    )
    upsert_latest(batch, upserts_df, keys, arrival_col, name)
    combined_df = batch.cache(
        upserts_df.withColumn("_fresh", F.lit(True)).unionByName(
            state_df, allowMissingColumns=True
        )
    )
    before_after_df = (
        OrderedRows.by(combined_df, keys, [arrival_col])
        .add(_replaced=lag("_image"))
        .rows.where("_fresh")
    )
    return before_after_df.select(
        arrival_col, *keys, retract_and_add(F.col("_replaced"), F.col("_image"))
    )


def update_totals(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    amount: Column,
    name: str = "totals",
) -> DataFrame:
    """Update per-key running totals. Return all keys with ``total`` and ``previous_total`` (null for a new key)."""
    delta_df = df.groupBy(*keys).agg(F.sum(amount).alias(TOTAL))
    state_df = batch.state(name, like=delta_df).withColumnRenamed(TOTAL, PREVIOUS_TOTAL)
    total = F.coalesce(
        F.col(PREVIOUS_TOTAL) + F.col(TOTAL), PREVIOUS_TOTAL, TOTAL
    ).cast(delta_df.schema[TOTAL].dataType)
    return batch.save(
        name,
        join_on(delta_df, state_df, keys, "full", null_safe=keys).withColumn(
            TOTAL, total
        ),
    )


def apply_changelog(
    batch: MicroBatch, changelog_df: DataFrame, name: str = "live"
) -> DataFrame:
    """Apply a changelog to a keyless state table and return its distinct rows, each with a ``copies`` count.

    Any aggregate can be computed from the result, including non-invertible ones such as a minimum.
    """
    signed_df = changelog_df.withColumn(SIGN_COLUMN, F.col(SIGN_COLUMN).cast("long"))
    merged_df = batch.merge_into(
        name,
        signed_df,
        lambda df: consolidate_changes(df).withColumnRenamed(
            COPIES_COLUMN, SIGN_COLUMN
        ),
    )
    return merged_df.withColumnRenamed(SIGN_COLUMN, COPIES_COLUMN)


def snapshot_to_changelog(
    batch: MicroBatch, snapshot_df: DataFrame, name: str = "result"
) -> DataFrame:
    """Save a fully recomputed snapshot and return its changelog relative to the previous one."""
    return compute_changelog(
        batch.state(name, like=snapshot_df), batch.save(name, snapshot_df)
    )


def run_update_aggregation(
    run: StreamRun, agg_df: DataFrame, keys: Sequence[str], interval: str | None = None
) -> DataFrame:
    """Run a Spark streaming aggregation in update mode, append its updates, and return the latest one per key.

    If ``interval`` is set, partial results are emitted at that processing-time interval.
    """
    return last_per_key(
        _append_updates(run, agg_df, interval), keys, ["batch_no"]
    ).drop("batch_no")


def _append_updates(
    run: StreamRun, agg_df: DataFrame, interval: str | None = None
) -> DataFrame:
    sink = run.sink("updates")
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: sink.append(
            batch_id, batch_df.withColumn("batch_no", F.lit(batch_id)), drain=True
        )
    )
    run.drain(writer, interval=interval)
    return sink.read()
