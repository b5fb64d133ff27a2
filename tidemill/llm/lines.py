"""Line deduplication using only Spark SQL expressions.

Only line hashes are shuffled. They are range-partitioned by hash and document, and additionally sorted by position.
This avoids skew: a line found in a third of all documents is spread over many tasks, and one streaming pass picks its
first occurrence in each document. Results are returned as compressed keep bitmaps; texts are rebuilt only when a
bitmap is applied.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.columns import make_struct
from tidemill.llm.documents import left_join_results, select_keyed_texts, pack_rows
from tidemill.plans.lineage import materialize_and_clean_shuffle, settled
from tidemill.plans.sizing import broadcast_if_small

_WHITESPACE = " \t\n\v\f\r"
_HASH_COLUMNS = ("hash_high", "hash_low")
_WORD_BITS = 64
_KEEP_ALL_MASK = -1


@settled
def keep_bitmaps(
    documents: DataFrame,
    *,
    min_documents: int = 10,
    min_key_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and a ``bitmap`` of lines to keep for each document with lines to drop.

    Texts are split on line feeds; a null or empty text is one empty line. A line's key is the line with ASCII
    whitespace trimmed and A to Z lowercased; keys are compared by a 128-bit hash. If a key has at least
    ``min_key_length`` characters and occurs under at least ``min_documents`` distinct ids, all its lines are dropped,
    or with ``keep_first`` all but the first by id and position. Null ids count as a single id that sorts first.
    Duplicate rows share one bitmap.

    A bitmap has a 1 for each line to keep, packed into 64-bit words. Only words that contain a 0 are stored, as
    ``bits``, each with the number of all-ones words ``skipped`` before it.
    """
    lines = materialize_and_clean_shuffle(
        _hash_lines(select_keyed_texts(documents), min_key_length)
    )
    sorted_lines = lines.repartitionByRange(
        *_HASH_COLUMNS, "doc_id"
    ).sortWithinPartitions(*_HASH_COLUMNS, "doc_id", "position", "row_key")
    doc_window = Window.partitionBy(*_HASH_COLUMNS, "doc_id").orderBy(
        "position", "row_key"
    )
    first_occurrences = sorted_lines.withColumn(
        "occurrence", F.row_number().over(doc_window)
    ).where("occurrence = 1")

    location = F.struct("doc_id", "position", "row_key")
    key_stats = first_occurrences.groupBy(*_HASH_COLUMNS).agg(
        F.count("*").alias("documents"), F.min(location).alias("first")
    )
    common_keys = materialize_and_clean_shuffle(
        key_stats.where(F.col("documents") >= min_documents).drop("documents")
    )
    common_lines = lines.join(broadcast_if_small(common_keys), list(_HASH_COLUMNS))
    return _compress_bitmaps(
        common_lines.where(location != F.col("first")) if keep_first else common_lines
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the ``text`` of the retained lines for every row."""
    joined = left_join_results(
        select_keyed_texts(documents), _decompress_bitmaps(bitmaps)
    )
    return joined.select(
        "doc_id",
        F.size(_lines("text")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        _filter_text_lines("text").alias("text"),
    )


def drop_common_lines(
    documents: DataFrame, *, min_documents: int = 10, keep_first: bool = True
) -> DataFrame:
    """Remove common lines, as determined by ``keep_bitmaps``, from the documents while preserving all columns.

    Documents left blank by the removal are dropped. All others are kept, including those that were already null or
    blank.
    """
    bitmaps = keep_bitmaps(
        documents, min_documents=min_documents, keep_first=keep_first
    )
    joined = left_join_results(pack_rows(documents), _decompress_bitmaps(bitmaps))
    # Emit the new text from a generator (explode) so that Spark does not recompute it for the filter.
    rewritten = joined.select(
        "original",
        "n_dropped",
        F.explode(F.array(_filter_text_lines("original.text"))).alias("text"),
    )
    remaining = rewritten.where(
        F.col("n_dropped").isNull() | (F.btrim("text", F.lit(_WHITESPACE)) != "")
    )
    return remaining.select(
        F.col("original").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _lines(text_col: str) -> Column:
    return F.split(text_col, "\n")


def _hash_lines(texts: DataFrame, min_key_length: int) -> DataFrame:
    lines = texts.select(
        "doc_id", "row_key", F.posexplode(_lines("text")).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(_WHITESPACE))
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    key = F.when(
        F.octet_length(stripped) == F.length(stripped), F.lower(stripped)
    ).otherwise(F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase))
    keyed_lines = lines.where(F.length(stripped) >= min_key_length).withColumn(
        "key", key
    )
    hash_cols = [F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS]
    return keyed_lines.select(*hash_cols, "doc_id", "row_key", "position")


def _compress_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    word_idx = F.floor(F.col("position") / _WORD_BITS).cast("int").alias("word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("position") % _WORD_BITS
    )
    words = dropped_lines.groupBy("doc_id", "row_key", word_idx).agg(
        F.bitwise_not(F.bit_or(bit_mask)).alias("bits")
    )
    words_per_doc = words.groupBy("doc_id", "row_key").agg(
        F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("all")
    )

    def encode_run(entry: Column, index: Column) -> Column:
        previous_idx = F.coalesce(F.get("all", index - 1)["word"], F.lit(-1))
        return make_struct(skipped=entry["word"] - previous_idx - 1, bits=entry["bits"])

    return words_per_doc.select(
        "doc_id", "row_key", F.transform("all", encode_run).alias("bitmap")
    )


def _decompress_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Expand the bitmaps into plain ``words`` for constant-time bit lookup, and compute ``n_dropped``."""
    all_ones = F.lit(_KEEP_ALL_MASK).cast("long")
    words = F.transform(
        "bitmap",
        lambda run: F.array_append(
            F.array_repeat(all_ones, run["skipped"]), run["bits"]
        ),
    )
    n_dropped = F.aggregate(
        "bitmap",
        F.lit(0).cast("long"),
        lambda acc, run: acc + F.bit_count(F.bitwise_not(run["bits"])),
    )
    return bitmaps.select(
        "doc_id",
        "row_key",
        F.flatten(words).alias("words"),
        n_dropped.alias("n_dropped"),
    )


def _filter_text_lines(text_col: str) -> Column:
    def should_keep(_: Column, position: Column) -> Column:
        word = F.coalesce(
            F.get("words", F.floor(position / _WORD_BITS).cast("int")),
            F.lit(_KEEP_ALL_MASK),
        )
        return F.getbit(word, position % _WORD_BITS) == 1

    return F.when(F.col("words").isNull(), F.col(text_col)).otherwise(
        F.array_join(F.filter(_lines(text_col), should_keep), "\n")
    )
