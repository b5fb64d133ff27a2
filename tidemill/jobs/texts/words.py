"""Word count jobs. A word is a sequence of ASCII letters, digits and underscores in the lowercased text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import or_zero, all_not_null, make_struct
from tidemill.functions.numbers import truncating_div
from tidemill.functions.terms import explode_top_terms
from tidemill.functions.text import words
from tidemill.operators.changelog import (
    COPIES_COLUMN,
    consolidate_changes,
    retract_and_add,
)
from tidemill.operators.ranges import explode_range
from tidemill.plans.sizing import (
    repartition_if_few_files,
    repartition_if_few_partitions,
)
from tidemill.sources.formats import delimited_format
from tidemill.sources.lines import read_text_files
from tidemill.sources.tables import read_table
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.options import RowOrdering, StreamOptions
from tidemill.streaming.run import StreamRun
from tidemill.streaming.source import Source
from tidemill.streaming.updating import (
    PREVIOUS_TOTAL,
    TOTAL,
    run_update_aggregation,
    apply_changelog,
    update_totals,
)

_SPACE_DELIMITED = delimited_format(" ")


def split_words(df: DataFrame, text_col: str) -> DataFrame:
    return df.select(F.explode(words(text_col)).alias("word"))


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` in a batch or streaming DataFrame."""
    return (
        split_words(df, text_col).groupBy("word").agg(F.count("*").alias("occurrences"))
    )


def count_words_in_files(
    spark: SparkSession,
    *,
    inputs: Sequence[str],
    output: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Count the words in directories of text files and write space-delimited ``word count`` lines.

    If ``stream`` is set, the files are processed incrementally, so later runs read only new files.
    """
    counts = count_words(
        read_text_files(spark, inputs, streaming=stream is not None), "line_text"
    )
    if stream is not None:
        counts = run_update_aggregation(StreamRun(spark, stream), counts, ["word"])
    return _SPACE_DELIMITED.store(counts, output)


def _stream_texts(run: StreamRun, data_dir: str, inputs: Sequence[str]) -> Source:
    """Stream lines from ``inputs``, falling back to the ``documents`` table if none are given."""
    if inputs:
        return Source(read_text_files(run.spark, inputs, streaming=True).toDF("text"))
    return run.stream(
        run.read(data_dir, "documents").select("doc_id", "text"), arrival="doc_id"
    )


def _update_word_totals(batch: MicroBatch) -> DataFrame:
    return update_totals(
        batch,
        split_words(repartition_if_few_partitions(batch.rows()), "text"),
        ["word"],
        F.lit(1),
        "words",
    )


def word_count_count_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    inputs: Sequence[str] = (),
    size: int = 10,
    slide: int = 5,
    output: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Count each word over a sliding count window of ``size`` occurrences that fires every ``slide`` occurrences.

    Firings are derived from a word's total before and after each micro-batch, so the state is one counter per word.
    """
    if size < 1 or slide < 1:
        raise ValueError(f"size and slide must be positive, not {size} and {slide}")

    def fire_windows(batch: MicroBatch) -> DataFrame:
        first_firing = truncating_div(or_zero(PREVIOUS_TOTAL), slide) + 1
        last_firing = truncating_div(TOTAL, slide)
        firings = explode_range(
            _update_word_totals(batch), first_firing, last_firing, "firing_no"
        )
        return firings.select(
            "word",
            "firing_no",
            F.least(F.col("firing_no") * slide, F.lit(size)).alias("window_count"),
        )

    run = StreamRun(spark, stream, RowOrdering.NONE)
    return run.append_each(
        _stream_texts(run, data_dir, inputs),
        fire_windows,
        run.sink(file_format=_SPACE_DELIMITED, path=output),
    )


def word_count_of_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    inputs: Sequence[str] = (),
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Maintain a histogram of word counts, retracting a word from its previous bucket when its count changes."""

    def update_histogram(batch: MicroBatch) -> None:
        changed = _update_word_totals(batch).where(
            ~F.col(TOTAL).eqNullSafe(F.col(PREVIOUS_TOTAL))
        )
        old, new = (
            F.when(all_not_null(count_col), make_struct(occurrences=F.col(count_col)))
            for count_col in (PREVIOUS_TOTAL, TOTAL)
        )
        apply_changelog(batch, changed.select(retract_and_add(old, new)), "counts")

    run = StreamRun(spark, stream, RowOrdering.NONE)
    run.process(_stream_texts(run, data_dir, inputs), update_histogram)
    return consolidate_changes(run.changes("counts")).withColumnRenamed(
        COPIES_COLUMN, "word_total"
    )


def document_terms_lateral(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: int = 3,
    stop_words: Sequence[str] | None = None,
    stop_list_size: int = 20,
) -> DataFrame:
    """Explode each document into its most frequent terms; a document with none yields one row with ``term_no`` 0.

    ``stop_words`` defaults to the ``stop_list_size`` most frequent words in the corpus.
    """
    documents = repartition_if_few_files(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    if stop_words is None:
        top_words = (
            count_words(documents, "text")
            .orderBy(F.desc("occurrences"), "word")
            .limit(stop_list_size)
        )
        stop_words = [row.word for row in top_words.collect()]
    return documents.select(
        "doc_id", explode_top_terms("text", stop_words, terms, outer=True)
    ).fillna(0, "term_no")
