"""Document archiving jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import all_not_null
from tidemill.plans.sizing import repartition_if_few_files
from tidemill.sources.archives import (
    read_sequence_files,
    read_text_archive,
    write_sequence_files,
    write_text_archive,
)
from tidemill.sources.tables import read_table
from tidemill.storage import resolve_output_path


def compressed_text_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    codecs: Sequence[str] = ("gzip", "bzip2", "deflate"),
    output: str | None = None,
) -> DataFrame:
    """Archive the documents as compressed text with each codec, and as SequenceFiles.

    Returns each document's character count and MD5 digest as read back from each archive.
    """
    texts = (
        read_table(spark, data_dir, "documents")
        .where(all_not_null("text"))
        .select("doc_id", "text")
    )
    documents = repartition_if_few_files(texts)
    output_dir = resolve_output_path(spark, output)
    archives = {}
    for codec in codecs:
        write_text_archive(documents, "doc_id", "text", (output_dir / codec).uri, codec)
        archives[codec] = read_text_archive(
            spark, (output_dir / codec).uri, "doc_id", "text"
        )
    write_sequence_files(
        documents, "doc_id", "text", (output_dir / "sequence_file").uri
    )
    archives["sequence_file"] = read_sequence_files(
        spark, (output_dir / "sequence_file").uri, "doc_id", "text"
    )

    fingerprint_cols = (
        "doc_id",
        F.char_length("text").cast("long").alias("char_count"),
        F.md5("text").alias("text_md5"),
    )
    return reduce(
        DataFrame.union,
        [
            df.select(F.lit(kind).alias("archive_kind"), *fingerprint_cols)
            for kind, df in archives.items()
        ],
    )
