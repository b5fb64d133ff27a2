"""Preprocess raw documents into token ids for training.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///tables hdfs:///tokens

Each stage reads the previous stage's full output from Parquet in the checkpoint directory, so losing an executor
requires recomputing at most part of one stage. Every stage except the last preserves the document columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.bpe import encode_documents
from tidemill.llm.decontamination import drop_contaminated, find_leaks
from tidemill.llm.lines import drop_common_lines
from tidemill.llm.near_duplicates import drop_near_duplicates
from tidemill.llm.tokenizer_files import WORD_BPE_FILE, read_tokenizer
from tidemill.llm.toxicity import drop_toxic, fit_toxicity
from tidemill.plans.lineage import materialize_and_clean_shuffle
from tidemill.session import build_session
from tidemill.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in ten or more documents, keeping the first occurrence of each.

    Documents that consist only of such lines are dropped. If an ``n_chars`` column is present, it is recomputed;
    rows with null text keep their original value.
    """
    cleaned_df = drop_common_lines(docs, min_documents=10, keep_first=True)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 hash of the decoded text. Null and empty texts have no ids."""
    encoded_df = encode_documents(
        docs, read_tokenizer(WORD_BPE_FILE), with_decoded=True
    )
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "tables", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
