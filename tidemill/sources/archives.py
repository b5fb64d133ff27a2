"""Read and write text records with 64-bit keys as compressed text files or Hadoop SequenceFiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import escape_line, unescape_line

_SEQUENCE_FILE_FORMAT = (
    "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
)
_HADOOP_TEXT_CLASS = "org.apache.hadoop.io.Text"


def write_text_archive(
    df: DataFrame, key_col: str, text_col: str, path: str, codec: str
) -> None:
    """Write each row as a tab-separated line of key and escaped text, compressed with the given Spark codec."""
    df.select(
        F.concat(F.col(key_col).cast("string"), F.lit("\t"), escape_line(text_col))
    ).write.text(path, compression=codec)


def read_text_archive(
    spark: SparkSession, path: str, key_col: str, text_col: str
) -> DataFrame:
    """Read a text archive, inferring each file's compression codec from its extension."""
    fields = F.split("value", "\t", 2)
    return spark.read.text(path).select(
        fields[0].cast("long").alias(key_col), unescape_line(fields[1]).alias(text_col)
    )


def write_sequence_files(df: DataFrame, key_col: str, text_col: str, path: str) -> None:
    """Write key-value SequenceFiles, a format only available through the RDD API."""
    pair_rdd = df.select(F.col(key_col).cast("string"), text_col).rdd.map(tuple)
    pair_rdd.saveAsNewAPIHadoopFile(
        path,
        _SEQUENCE_FILE_FORMAT,
        keyClass=_HADOOP_TEXT_CLASS,
        valueClass=_HADOOP_TEXT_CLASS,
    )


def read_sequence_files(
    spark: SparkSession, path: str, key_col: str, text_col: str
) -> DataFrame:
    pairs_df = spark.createDataFrame(
        spark.sparkContext.sequenceFile(path),
        "key string, text string",
        verifySchema=False,
    )
    return pairs_df.select(
        F.col("key").cast("long").alias(key_col), F.col("text").alias(text_col)
    )
