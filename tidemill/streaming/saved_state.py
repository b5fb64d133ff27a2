"""Bootstrap and read Spark's built-in state store for a streaming aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.folds import AssociativeAggregate, aggregate_by_key
from tidemill.streaming.run import StreamRun


@dataclass(frozen=True)
class KeyedState:
    """Per-key integer or double aggregates, held in the state store of one of a run's queries.

    Rows are partially aggregated within each task before they reach the store, so hot keys add no load to it.
    """

    run: StreamRun
    keys: Sequence[str]
    folds: Mapping[str, AssociativeAggregate]
    query: str = "keyed_state"

    def advance(self, seed_df: DataFrame, stream_df: DataFrame) -> None:
        """Aggregate the available input into the state and stop. The first run bootstraps from ``seed_df``.

        Both inputs must have the key and aggregate columns. The seed data is written once and read as a
        second source whose offset is checkpointed, so later runs do not apply it again.
        """
        initial_state_df = aggregate_by_key(seed_df, self.keys, self.folds)
        seed_path = self.run.folder / "seeds" / self.query
        seed_path.publish(
            lambda staging_dir: initial_state_df.write.parquet(staging_dir.uri)
        )
        combined_df = (
            self.run.spark.readStream.schema(initial_state_df.schema)
            .parquet(seed_path.uri)
            .unionByName(stream_df)
        )
        aggregated_df = aggregate_by_key(combined_df, self.keys, self.folds)
        self.run.drain(
            aggregated_df.writeStream.outputMode("update").format("noop"), self.query
        )

    def read(self) -> DataFrame:
        """Read the checkpointed state as a DataFrame without running the query."""
        state_df = self.run.spark.read.format("statestore").load(
            self.run.checkpoint(self.query)
        )
        # The state store names its fields after the aggregate functions, so match them to ``folds`` by position.
        buffer_fields = zip(self.folds, state_df.schema["value"].dataType, strict=True)
        fields_ddl = ", ".join(
            f"{name}: {field.dataType.simpleString()}" for name, field in buffer_fields
        )
        return state_df.select(
            "key", F.col("value").cast(f"struct<{fields_ddl}>")
        ).select("key.*", "value.*")
