"""File formats that round-trip data losslessly, given the schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tidemill.functions.text import escape_line, unescape_line
from tidemill.storage import resolve_output_path

# Spark's text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_NESTED_TYPES = (StructType, ArrayType, MapType)


@dataclass(frozen=True)
class FileFormat:
    """A Spark file source with fixed options. Writes never overwrite an existing path."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)

    def with_options(self, **options: str) -> FileFormat:
        return replace(self, options={**self.options, **options})

    def encode(self, df: DataFrame) -> DataFrame:
        """Convert rows to this format's storage representation."""
        return df

    def decode(self, encoded_df: DataFrame, schema: StructType) -> DataFrame:
        """Convert stored rows back to ``schema``, reversing ``encode``."""
        return encoded_df

    def stored_schema(self, schema: StructType) -> StructType:
        return schema

    def write(self, df: DataFrame, path: str) -> None:
        self.encode(df).write.format(self.source).options(**self.options).save(path)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        return self.encode(df).writeStream.format(self.source).options(**self.options)

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        streaming: bool = False,
    ) -> DataFrame:
        reader = (
            (spark.readStream if streaming else spark.read)
            .format(self.source)
            .options(**self.options)
        )
        return self.decode(reader.schema(self.stored_schema(schema)).load(path), schema)

    def store(self, df: DataFrame, path: str | None = None) -> DataFrame:
        """Write ``df`` to ``path`` (a scratch directory by default) and read it back."""
        output_path = resolve_output_path(df.sparkSession, path).uri
        self.write(df, output_path)
        return self.read(df.sparkSession, output_path, df.schema)


class _DelimitedFormat(FileFormat):
    """CSV with one line per row, so that files stay splittable.

    Nulls are written as ``\\N``. Line breaks and backslashes in strings are escaped, binary values are
    hex-encoded, and nested values are serialized as JSON.
    """

    def encode(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[
                _to_text(df[column.name], column.dataType).alias(column.name)
                for column in df.schema
            ]
        )

    def decode(self, encoded_df: DataFrame, schema: StructType) -> DataFrame:
        return encoded_df.select(
            *[
                _from_text(encoded_df[column.name], column.dataType).alias(column.name)
                for column in schema
            ]
        )

    def stored_schema(self, schema: StructType) -> StructType:
        string_encoded_types = (*_NESTED_TYPES, BinaryType)
        return StructType(
            [
                (
                    StructField(column.name, StringType())
                    if isinstance(column.dataType, string_encoded_types)
                    else column
                )
                for column in schema
            ]
        )


def _to_text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, _NESTED_TYPES):
        return F.to_json(value, _TIMESTAMP_FORMAT_OPTIONS)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    return escape_line(value) if isinstance(data_type, StringType) else value


def _from_text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, _NESTED_TYPES):
        return F.from_json(value, data_type, _TIMESTAMP_FORMAT_OPTIONS)
    if isinstance(data_type, BinaryType):
        return F.unhex(value)
    return unescape_line(value) if isinstance(data_type, StringType) else value


def delimited_format(separator: str = ",", **options: str) -> FileFormat:
    """Create a delimited text format. Extra ``options``, such as ``header``, are passed to Spark's CSV source."""
    lossless_options = {
        "sep": separator,
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }
    return _DelimitedFormat(
        "csv", {**lossless_options, **_TIMESTAMP_FORMAT_OPTIONS, **options}
    )


AVRO = FileFormat("avro")
"""Avro container files. Requires the ``spark-avro`` package on the classpath."""
CSV = delimited_format()
JSON_LINES = FileFormat("json", {"mode": "FAILFAST", **_TIMESTAMP_FORMAT_OPTIONS})
ORC = FileFormat("orc")
PARQUET = FileFormat("parquet")
