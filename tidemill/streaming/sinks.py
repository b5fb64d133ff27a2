"""An append-only sink that commits each micro-batch exactly once."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemill.sources.formats import PARQUET, FileFormat
from tidemill.storage import SharedPath

_SCHEMA_FILE = "_schema.json"


def format_batch_dir_name(batch_id: int) -> str:
    """Return a zero-padded directory name that sorts in batch ID order."""
    return f"batch-{batch_id:010d}"


@dataclass(frozen=True)
class Sink:
    """An idempotent file sink with one subdirectory per micro-batch. Retries skip batches already committed."""

    path: SharedPath
    file_format: FileFormat = PARQUET

    def append(self, batch_id: int, df: DataFrame, drain: bool = False) -> None:
        """Write a batch. With ``drain``, a skipped batch is still evaluated so that Spark's state store commits."""
        (self.path / _SCHEMA_FILE).publish(
            lambda file: file.write_text(df.schema.json())
        )
        batch_dir = self.path / format_batch_dir_name(batch_id)
        if (
            not batch_dir.publish(
                lambda staging_dir: self.file_format.write(df, staging_dir.uri)
            )
            and drain
        ):
            df.write.format("noop").mode("append").save()

    def read(self, streaming: bool = False) -> DataFrame:
        """Read all committed batches as a static DataFrame, or as a stream for a downstream job."""
        schema = StructType.fromJson(json.loads((self.path / _SCHEMA_FILE).read_text()))
        recursive_format = self.file_format.with_options(recursiveFileLookup="true")
        return recursive_format.read(self.path.spark, self.path.uri, schema, streaming)
