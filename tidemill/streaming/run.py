"""A single run of a streaming job: process all available input, commit, and stop."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemill.plans.sizing import get_shuffle_partitions, estimate_num_partitions
from tidemill.session import configure_session, using_settings
from tidemill.sources.formats import PARQUET, FileFormat
from tidemill.sources.tables import read_table, read_table_stream
from tidemill.storage import SharedPath, resolve_output_path
from tidemill.streaming.microbatch import MicroBatch, connect
from tidemill.streaming.options import LateRowsError, RowOrdering, StreamOptions
from tidemill.streaming.replay import MIN_BATCHES, ReplayStagingArea
from tidemill.streaming.sinks import Sink
from tidemill.streaming.source import END_MARKER, Source
from tidemill.streaming.state import VersionedStateStore

Sources = Source | Mapping[str, Source]

_DEFAULT_SOURCE_NAME = "main"
_JOB_MARKER_FILE = "_job.txt"
_DROPPED_ROWS_MARKER_FILE = "rows_were_dropped.txt"
_MAX_RETAINED_BATCHES = 100_000


class StreamRun:
    """Runs a job's streaming queries and manages their checkpoints, state and output under one directory.

    ``order`` is the row ordering the job's result depends on. Table files are streamed directly unless that ordering
    or the options require a replay. A job with multiple queries must name each one; they run sequentially.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions | None = None,
        order: RowOrdering = RowOrdering.ARRIVAL,
    ):
        options = options or StreamOptions()
        self.spark = configure_session(spark)
        self.folder = resolve_output_path(spark, options.folder, "stream")
        self.options = replace(options, folder=self.folder.uri)
        self._order = order
        self._inbox = ReplayStagingArea(self.folder / "inbox", options, order)
        self._tasks_for_replays = 0

    @cached_property
    def _replays(self) -> bool:
        """Whether input is replayed. A checkpoint pins its sources, so a resumed job keeps its original mode."""
        if self.options.live:
            return False
        if not (self.folder / "checkpoint").exists():
            return self.options.asks_for_replay(self._order)
        if self._inbox.path.exists():
            return True
        if self.options.until is not None or self._order is RowOrdering.ARRIVAL:
            raise ValueError(
                f"the job in {self.folder.uri} streams whole files, so it cannot go on as a replay"
            )
        return False

    @property
    def _waits_for_end(self) -> bool:
        return self._order is RowOrdering.EVENT_TIME and not self.options.live

    def read(self, data_dir: str, name: str, path: str | None = None) -> DataFrame:
        """Read an input table. Apply filters and projections before passing it to ``stream``."""
        if self._replays:
            return read_table(self.spark, data_dir, name, path)
        # Skip rate limiting if no window closes before the end of input: smaller batches would only carry more state.
        return read_table_stream(
            self.spark, data_dir, name, path, paced=not self._waits_for_end
        )

    def stream(
        self,
        df: DataFrame,
        name: str = _DEFAULT_SOURCE_NAME,
        arrival: str = "seq",
        wide: bool = False,
    ) -> Source:
        """Create a source from a streaming DataFrame, or replay a static one ordered by its ``arrival`` column.

        Set ``wide`` to spread even small batches across all tasks when rows are expensive to process.
        """
        if df.isStreaming:
            return Source(
                self._with_end(df) if self._waits_for_end else df,
                delay_ms=self.options.max_delay_ms,
            )
        row_count = self._inbox.load(df, name, arrival, wide)
        self._tasks_for_replays += (
            get_shuffle_partitions(self.spark)
            if wide
            else estimate_num_partitions(self.spark, row_count)
        )
        return Source(self._inbox.stream(name, df), delay_ms=self.options.max_delay_ms)

    def _with_end(self, stream_df: DataFrame) -> DataFrame:
        """Add a sentinel row to the stream once a run has written the end-of-input marker file."""
        marker_dir = self.folder / "end"
        if self.options.ends_input:
            (marker_dir / "end.txt").publish(lambda file: file.write_text("end"))
        sentinel_df = self.spark.readStream.text((marker_dir / "*.txt").uri).select(
            F.lit(True).alias(END_MARKER)
        )
        return stream_df.withColumn(END_MARKER, F.lit(False)).unionByName(
            sentinel_df, allowMissingColumns=True
        )

    def with_restart(
        self, df: DataFrame, arrival: str = "seq"
    ) -> tuple[StreamRun, StreamRun]:
        """Split this run in two: one that stops halfway through the input, and one that resumes from there."""
        if df.isStreaming:
            return self, self
        min_seq, max_seq = df.agg(F.min(arrival), F.max(arrival)).first()
        midpoint = 0 if min_seq is None else (min_seq + max_seq) // 2
        half_options = replace(
            self.options, batches=math.ceil((self.options.batches or MIN_BATCHES) / 2)
        )
        stop_options = replace(
            half_options,
            until=(
                midpoint
                if half_options.until is None
                else min(midpoint, half_options.until)
            ),
        )
        return StreamRun(self.spark, stop_options), StreamRun(self.spark, half_options)

    def sink(
        self,
        name: str = _DEFAULT_SOURCE_NAME,
        file_format: FileFormat = PARQUET,
        path: str | None = None,
    ) -> Sink:
        """Return a sink at ``path``, or under the job directory by default.

        A sink skips batch IDs it has already committed, so a path written by another job is rejected.
        """
        if not path:
            return Sink(self.folder / "output" / name, file_format)
        output_path = SharedPath(self.spark, path)
        job_uri = self.folder.qualified()
        job_marker = output_path / _JOB_MARKER_FILE
        if not output_path.children():
            job_marker.publish(lambda file: file.write_text(job_uri))
        if not job_marker.exists() or job_marker.read_text() != job_uri:
            raise FileExistsError(f"{path} is not an output of the job in {job_uri}")
        return Sink(output_path, file_format)

    def checkpoint(self, query: str = _DEFAULT_SOURCE_NAME) -> str:
        return (self.folder / "checkpoint" / query).uri

    def drain(
        self,
        writer: DataStreamWriter,
        query: str = _DEFAULT_SOURCE_NAME,
        interval: str | None = None,
        min_tasks: int = 1,
    ) -> None:
        """Run a query until it has committed all available input, optionally triggering one batch per ``interval``."""
        use_processing_time = bool(interval or self._tasks_for_replays)
        trigger = (
            {"processingTime": interval or "0 seconds"}
            if use_processing_time
            else {"availableNow": True}
        )
        settings = {
            "spark.sql.shuffle.partitions": self._parallelism(min_tasks),
            "spark.sql.streaming.numRecentProgressUpdates": _MAX_RETAINED_BATCHES,
        }
        self._inbox.release()
        with using_settings(self.spark, settings):
            active_query = (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint(query))
                .start()
            )
        try:
            wait = (
                active_query.processAllAvailable
                if use_processing_time
                else active_query.awaitTermination
            )
            wait()
            while self._inbox.release():
                wait()
        finally:
            active_query.stop()
            self._refuse_dropped_rows(active_query)

    def _refuse_dropped_rows(self, query: StreamingQuery) -> None:
        """Fail this run and all later ones if late rows were dropped, which Spark's windows only report as a metric."""
        marker_file = self.folder / _DROPPED_ROWS_MARKER_FILE
        if any(
            op.numRowsDroppedByWatermark
            for progress in query.recentProgress
            for op in progress.stateOperators
        ):
            message = f"rows came after their windows in {self.folder.uri} had closed; start anew with a longer delay"
            marker_file.publish(lambda file: file.write_text(message))
        if marker_file.exists():
            raise LateRowsError(marker_file.read_text())

    def _parallelism(self, min_tasks: int) -> int:
        """Return the shuffle partition count, reduced for a small replay that ends with this run."""
        num_partitions = get_shuffle_partitions(self.spark)
        if self.options.ends_input and self._tasks_for_replays:
            num_partitions = min(
                num_partitions, max(self._tasks_for_replays, min_tasks)
            )
        return self.options.parallelism or num_partitions

    def append(
        self,
        stream_df: DataFrame,
        file_format: FileFormat = PARQUET,
        path: str | None = None,
        partition_by: Sequence[str] = (),
        query: str = _DEFAULT_SOURCE_NAME,
    ) -> DataFrame:
        """Write a stream through Spark's exactly-once file sink and return the committed rows."""
        output_uri = self.sink(query, path=path).path.uri
        writer = file_format.stream_writer(stream_df).option("path", output_uri)
        self.drain(writer.partitionBy(*partition_by) if partition_by else writer, query)
        return file_format.read(self.spark, output_uri, stream_df.schema).select(
            *stream_df.columns
        )

    def process(
        self,
        sources: Sources,
        batch_fn: Callable[[MicroBatch], object],
        query: str = _DEFAULT_SOURCE_NAME,
    ) -> None:
        """Call ``batch_fn`` on every micro-batch of a single source or of multiple named sources."""
        sources_by_name = (
            {_DEFAULT_SOURCE_NAME: sources} if isinstance(sources, Source) else sources
        )
        state_store = self._state(query)
        late_rows_path = (
            self.folder / "late" / query if self.options.set_aside_late else None
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with MicroBatch(
                batch_id, batch_df, sources_by_name, state_store, late_rows_path
            ) as batch:
                batch_fn(batch)

        # The batch function may fan a few rows out into many, so always give it all cores.
        num_cores = self.spark.sparkContext.defaultParallelism
        self.drain(
            connect(sources_by_name).writeStream.foreachBatch(process_batch),
            query,
            min_tasks=num_cores,
        )

    def append_each(
        self,
        sources: Sources,
        batch_fn: Callable[[MicroBatch], DataFrame],
        sink: Sink | None = None,
    ) -> DataFrame:
        """Append the output of ``batch_fn`` for every micro-batch to a sink, and return the sink's rows."""
        sink = sink or self.sink()
        self.process(sources, lambda batch: batch.emit(sink, batch_fn(batch)))
        return sink.read()

    def table(self, name: str, query: str = _DEFAULT_SOURCE_NAME) -> DataFrame:
        """Read the latest version of a state table saved by the micro-batches."""
        versions = self._state(query).versions(name)
        if not versions:
            raise ValueError(
                f"no table {name!r} has been saved under {self.folder.uri}"
            )
        return self.spark.read.parquet(versions[-1].uri)

    def changes(self, name: str, query: str = _DEFAULT_SOURCE_NAME) -> DataFrame:
        """Read the rows merged into a state table: its latest compacted snapshot and all subsequent deltas."""
        return self.spark.read.parquet(
            *[part.uri for part in self._state(query).parts(name)]
        )

    def _state(self, query: str) -> VersionedStateStore:
        return VersionedStateStore(self.folder / "state" / query)
