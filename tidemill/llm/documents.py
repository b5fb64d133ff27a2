"""Helpers for selecting document text and joining results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.sieve import split_by_bloom_filter
from tidemill.plans.sizing import fits_broadcast


def row_key() -> Column:
    """Hash id and text into a join key. It distinguishes rows with null or equal ids; duplicate rows share a key."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null valid UTF-8, and any extra columns."""
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return documents.select(
        F.col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``row_key``."""
    return select_texts(documents, row_key().alias("row_key"))


def among(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` with a materialized single-column key table, which is broadcast if it is small enough."""
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), keys_df.columns, "semi")
    # Use an inner join: the optimizer would push a semi or anti join, and its shuffle, below the Bloom filter.
    return split_by_bloom_filter(df, keys_df).suspects.join(
        keys_df.distinct(), keys_df.columns
    )


def left_join_results(df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left-join materialized results to ``df`` on ``doc_id`` and ``row_key``, which must be unique in the results.

    Unmatched rows skip the shuffle as long as the result keys, or a Bloom filter of them, fit in a broadcast.
    """
    keys_df = results_df.select("row_key")
    if fits_broadcast(keys_df):
        candidates_df, unmatched_df = (
            df.join(F.broadcast(keys_df), "row_key", how) for how in ("semi", "anti")
        )
    else:
        candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df)
    return _join_on_row_key(candidates_df, results_df, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def inner_join_results(df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Like ``left_join_results``, but keep only the rows with results and deduplicate them."""
    candidates_df = among(df, results_df.select("row_key")).dropDuplicates(
        ["doc_id", "row_key"]
    )
    return _join_on_row_key(candidates_df, results_df, "inner")


def pack_rows(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``row_key`` and the full row, nested in an ``original`` struct to avoid name collisions."""
    return documents.select(
        F.col("doc_id").cast("long"),
        row_key().alias("row_key"),
        F.struct("*").alias("original"),
    )


def without(documents: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join documents with a materialized table on ``doc_id`` and ``row_key``, keeping all document columns."""
    keys_df = rejected_df.select("doc_id", "row_key")
    if fits_broadcast(keys_df):
        return _join_on_row_key(
            pack_rows(documents), F.broadcast(keys_df), "anti"
        ).select("original.*")
    candidates_df, unmatched_df = split_by_bloom_filter(
        pack_rows(documents), keys_df.select("row_key")
    )
    false_positives_df = _join_on_row_key(
        candidates_df, keys_df.withColumn("is_named", F.lit(True)), "left"
    ).where("is_named IS NULL")
    return false_positives_df.select("original.*").union(
        unmatched_df.select("original.*")
    )


def sample_by_hash(df: DataFrame, sample_size: int, *columns: str) -> DataFrame:
    """Sample the ``sample_size`` rows with the smallest hash of ``columns``, independent of partitioning."""
    return df.orderBy(F.xxhash64(*columns), *columns).limit(sample_size)


def _join_on_row_key(df: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    renamed_df = results_df.withColumnsRenamed(
        {"doc_id": "found_id", "row_key": "found_key"}
    )
    join_condition = (F.col("row_key") == F.col("found_key")) & F.col(
        "doc_id"
    ).eqNullSafe(F.col("found_id"))
    return df.join(renamed_df, join_condition, how).drop("found_id", "found_key")
