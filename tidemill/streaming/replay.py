"""Replay stored tables as streams in arrival order.

A table's files are not ordered. Undelivered rows are therefore staged in a few directories, each holding one contiguous
range of arrival numbers. The directories are then moved, one at a time, into the input path of Spark's file source.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.plans.sizing import get_shuffle_partitions, estimate_num_partitions
from tidemill.plans.slices import quantiles, with_bucket_index
from tidemill.storage import SharedPath
from tidemill.streaming.options import LateRowsError, RowOrdering, StreamOptions
from tidemill.streaming.source import END_MARKER

MIN_BATCHES = 2

# Beyond this count, increase the batch size instead, so that state processing stays proportional to the input size.
_MAX_BATCHES = 16
_LOAD_MANIFEST_FILE = "_receipt.json"


@dataclass(frozen=True)
class _LoadManifest:
    """A source's cumulative progress after one load."""

    last_arrival: int | None = None
    rows: int = 0
    ended: bool = False


class ReplayStagingArea:
    """Stages and releases the replay batches for all sources of a job."""

    def __init__(self, path: SharedPath, options: StreamOptions, order: RowOrdering):
        self.path = path
        self._options = options
        self._order = order
        self._staged = path / "staged"
        self._arrived = path / "arrived"

    def load(
        self, df: DataFrame, name: str, arrival_col: str, full_parallelism: bool
    ) -> int:
        """Stage the table's new rows, and return the source's cumulative row count."""
        load_dirs = (self._staged / name).children()
        manifest = (
            _LoadManifest(
                **json.loads((load_dirs[-1] / _LOAD_MANIFEST_FILE).read_text())
            )
            if load_dirs
            else _LoadManifest()
        )
        pending_df = self._undelivered(df, name, F.col(arrival_col), manifest)
        min_batches = self._options.batches or MIN_BATCHES
        row_count, last_arrival, arrival_quantiles = pending_df.agg(
            F.count("*"),
            F.max(arrival_col),
            quantiles(arrival_col, min_batches * _MAX_BATCHES),
        ).first()
        if manifest.ended and row_count:
            raise LateRowsError(
                f"the input in {self.path.uri} has ended; rows added since then need a new folder"
            )
        if (
            load_dirs
            and not row_count
            and (manifest.ended or not self._options.ends_input)
        ):
            return manifest.rows

        spark = df.sparkSession
        num_batches = max(
            min_batches,
            min(
                math.ceil(
                    row_count
                    / (get_shuffle_partitions(spark) * self._options.rows_per_task)
                ),
                _MAX_BATCHES,
            ),
        )
        num_partitions = (
            get_shuffle_partitions(spark)
            if full_parallelism
            else estimate_num_partitions(spark, math.ceil(row_count / num_batches))
        )
        partitioned_df = (
            pending_df.repartition(num_partitions, arrival_col)
            if len(df.inputFiles()) < num_partitions
            else pending_df
        )
        boundaries = (
            [
                arrival_quantiles[i * (len(arrival_quantiles) + 1) // num_batches - 1]
                for i in range(1, num_batches)
            ]
            if row_count
            else []
        )
        last_arrival = max({last_arrival, manifest.last_arrival} - {None}, default=None)
        manifest = _LoadManifest(
            last_arrival, manifest.rows + row_count, self._options.ends_input
        )

        def write_load(load_dir: SharedPath) -> None:
            _assign_replay_batches(
                partitioned_df, arrival_col, boundaries, manifest.ended
            ).write.partitionBy("_stretch").parquet(load_dir.uri)
            (load_dir / _LOAD_MANIFEST_FILE).write_text(json.dumps(asdict(manifest)))

        (self._staged / name / f"load-{len(load_dirs):06d}").publish(write_load)
        return manifest.rows

    def stream(self, name: str, like: DataFrame) -> DataFrame:
        schema = like.withColumn(END_MARKER, F.lit(False)).schema
        return like.sparkSession.readStream.schema(schema).parquet(
            (self._arrived / "*" / name).uri
        )

    def release(self) -> bool:
        """Release the next staged batch of every source in a single move. Return whether anything was released."""
        step_dir = self.path / "next"
        for source_dir in self._staged.children():
            pending_dirs = _waiting(source_dir)
            if pending_dirs and not (step_dir / source_dir.name).exists():
                pending_dirs[0].move_to(step_dir / source_dir.name)
        if not step_dir.children():
            return False
        step_dir.move_to(self._arrived / f"step-{len(self._arrived.children()):08d}")
        return True

    def _undelivered(
        self, df: DataFrame, name: str, arrival_col: Column, manifest: _LoadManifest
    ) -> DataFrame:
        until = self._options.until
        pending_df = df if until is None else df.where(arrival_col <= until)
        if manifest.last_arrival is None:
            return pending_df
        if df.where(arrival_col <= manifest.last_arrival).count() == manifest.rows:
            return pending_df.where(arrival_col > manifest.last_arrival)

        released_dirs = [
            step_dir / name
            for step_dir in self._arrived.children()
            if (step_dir / name).exists()
        ]
        loaded_uris = [
            batch_dir.uri
            for batch_dir in (*released_dirs, *_waiting(self._staged / name))
        ]
        pending_df = pending_df.exceptAll(
            df.sparkSession.read.schema(df.schema).parquet(*loaded_uris)
        )
        if (
            self._order is RowOrdering.ARRIVAL
            and not pending_df.where(arrival_col <= manifest.last_arrival).isEmpty()
        ):
            raise LateRowsError(
                f"{name} has new rows that arrived before row {manifest.last_arrival}, which is done"
            )
        return pending_df


def _waiting(source_dir: SharedPath) -> list[SharedPath]:
    return [
        batch_dir
        for load_dir in source_dir.children()
        for batch_dir in load_dir.children()
    ]


def _assign_replay_batches(
    df: DataFrame, arrival_col: str, boundaries: list[int], ended: bool
) -> DataFrame:
    """Add the batch index ``_stretch`` and a sentinel row that marks whether the input ends, so no load is empty."""
    bucketed_df = with_bucket_index(
        df, F.col(arrival_col), boundaries, "_stretch"
    ).withColumn(END_MARKER, F.lit(False))
    sentinel_cols = {
        END_MARKER: F.when(F.lit(ended), True),
        "_stretch": F.lit(len(set(boundaries))),
    }
    sentinel_df = (
        df.sparkSession.range(0, 1, numPartitions=1)
        .withColumns(sentinel_cols)
        .drop("id")
    )
    combined_df = bucketed_df.unionByName(sentinel_df, allowMissingColumns=True)
    return combined_df.withColumn(
        "_stretch", F.lpad(F.col("_stretch").cast("string"), 6, "0")
    )
