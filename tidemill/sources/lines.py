"""Read and parse text lines, either directly from files or from the preloaded ``file_lines`` table."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from tidemill.functions.columns import (
    ColumnLike,
    all_of,
    any_of,
    as_column,
    evaluate_once,
    all_not_null,
)
from tidemill.functions.temporal import parse_time
from tidemill.functions.text import (
    parse_csv_fields,
    parse_integer,
    parse_unsigned_int,
    split_exactly,
)
from tidemill.operators.folds import MAX
from tidemill.operators.ordered import OrderedRows, lag, row_number, running_agg
from tidemill.plans.lineage import materialize
from tidemill.session import configure_session
from tidemill.sources.tables import read_table
from tidemill.storage import SharedPath

_GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def matches_glob(path: ColumnLike, pattern: str) -> Column:
    """Check whether a path matches a glob. ``**`` matches across directories; ``*`` and ``?`` do not."""
    tokens = re.split(r"(\*\*|\*|\?)", pattern)
    regex = "".join(_GLOB_TO_REGEX.get(token, re.escape(token)) for token in tokens)
    # The prefix check is logically redundant, but unlike the regex it can be pushed down to the scan.
    return as_column(path).startswith(tokens[0]) & as_column(path).rlike(
        rf"(?s)\A{regex}\z"
    )


def matches_path_filters(
    path: ColumnLike, include: Sequence[str], exclude: Sequence[str] = ()
) -> Column:
    """Check whether a path matches at least one ``include`` glob and no ``exclude`` glob."""
    return any_of(matches_glob(path, glob) for glob in include) & ~any_of(
        matches_glob(path, glob) for glob in exclude
    )


def read_loaded_lines(
    spark: SparkSession,
    data_dir: str,
    include: Sequence[str],
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Read the ``file_lines`` rows whose file path matches the filters."""
    return read_table(spark, data_dir, "file_lines").where(
        matches_path_filters("file_path", include, exclude)
    )


def read_text_files(
    spark: SparkSession, paths: Sequence[str], streaming: bool = False
) -> DataFrame:
    """Read all files under ``paths`` as a batch or stream of ``line_text``, inferring compression by extension."""
    if not paths:
        raise ValueError("at least one input path is needed")
    reader = (
        configure_session(spark).readStream
        if streaming
        else configure_session(spark).read
    ).option("recursiveFileLookup", True)
    return reduce(DataFrame.union, map(reader.text, paths)).toDF("line_text")


def read_numbered_lines(
    spark: SparkSession,
    directory: str,
    include: Sequence[str],
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Read a directory's matching files into the ``file_lines`` schema, with relative paths and line numbers.

    Files excluded by the filters are never opened. Large files are still read and numbered in parallel.
    ``seq`` is a global row number, ordered by path and line.
    """
    root = SharedPath(spark, directory).qualified().rstrip("/")
    file_uri = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    lines_df = (
        configure_session(spark)
        .read.text(directory, recursiveFileLookup=True)
        .select(
            F.substr(file_uri, F.lit(len(root) + 2)).alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line_text"),
        )
    )
    filtered_df = lines_df.where(matches_path_filters("file_path", include, exclude))
    # Materialize so that the generated IDs stay stable across later passes.
    indexed_df = materialize(
        filtered_df.withColumn("place", F.monotonically_increasing_id())
    )
    numbered = OrderedRows.by(indexed_df, [], ["file_path", "block", "place"]).add(
        seq=row_number(), before=lag("file_path")
    )
    file_start_seq = F.when(
        ~F.col("file_path").eqNullSafe(F.col("before")), F.col("seq")
    )
    line_no = (F.col("seq") - F.col("first_seq") + 1).alias("line_no")
    return numbered.add(first_seq=running_agg(MAX, file_start_seq)).rows.select(
        "seq", "file_path", line_no, "line_text"
    )


def read_lines(
    spark: SparkSession, data_dir: str, directory: str, path: str | None = None
) -> DataFrame:
    """Read ``line_text`` from the files at ``path`` if given, otherwise from ``directory`` in ``file_lines``."""
    if path:
        return read_text_files(spark, [path])
    return read_loaded_lines(spark, data_dir, [f"{directory}/**"]).select("line_text")


def parse_csv_lines(lines_df: DataFrame, schema: str, output_col: str) -> DataFrame:
    """Parse each CSV line into the struct ``output_col``, which is null if the line does not match the schema.

    Empty fields are parsed as null, which is invalid for ``not null`` columns. Whitespace is not trimmed, and
    integers and timestamps must be in canonical format.
    """
    struct_type = StructType.fromDDL(schema)
    raw_values = [F.col("_fields")[index] for index in range(len(struct_type))]
    parsed_values = [
        _parse_field(raw, field.dataType).alias(field.name)
        for raw, field in zip(raw_values, struct_type, strict=True)
    ]
    is_valid = all_of(
        parsed.isNotNull() | (raw.isNull() & field.nullable)
        for raw, parsed, field in zip(
            raw_values, parsed_values, struct_type, strict=True
        )
    )
    split_df = lines_df.withColumn(
        "_fields", evaluate_once(parse_csv_fields("line_text", len(struct_type)))
    )
    return split_df.withColumn(
        output_col, evaluate_once(F.when(is_valid, F.struct(*parsed_values)))
    ).drop("_fields")


def _parse_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type.simpleString())
    return (
        parse_time(text)
        if isinstance(data_type, TimestampNTZType)
        else text.try_cast(data_type)
    )


def split_lines(lines_df: DataFrame, schema: str, separator: str) -> DataFrame:
    """Split lines into typed columns, dropping lines that do not match the schema.

    Quoting is not supported, and ``int`` fields must consist of one to nine digits.
    """
    struct_type = StructType.fromDDL(schema)
    split_df = lines_df.select(
        evaluate_once(split_exactly("line_text", separator, len(struct_type))).alias(
            "fields"
        )
    )

    def parse_value(text: Column, data_type: DataType) -> Column:
        return (
            parse_unsigned_int(text)
            if isinstance(data_type, IntegerType)
            else _parse_field(text, data_type)
        )

    typed_cols = [
        parse_value(F.col("fields")[index], field.dataType).alias(field.name)
        for index, field in enumerate(struct_type)
    ]
    return split_df.select(*typed_cols).where(all_not_null(*struct_type.names))
