"""Predefined report queries. Each applies one operator to a whole table and returns one row per input row.

Texts and token ids are reported as SHA-256 digests, so that runs and engines can be compared cheaply. The operators
themselves return the full outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.bpe import encode_documents
from tidemill.llm.decontamination import find_leaks, flag_contaminated
from tidemill.llm.lines import apply_bitmaps, keep_bitmaps
from tidemill.llm.near_duplicates import near_duplicate_groups
from tidemill.llm.quality_model import score_quality
from tidemill.llm.quality_rules import evaluate_quality_by_host
from tidemill.llm.repeated_passages import remove_repeated_spans, find_repeats
from tidemill.llm.sketches import SimilarityConfig
from tidemill.llm.token_counts import count_tokens
from tidemill.llm.tokenizer_files import PIECE_BPE_FILE, WORD_BPE_FILE, read_tokenizer
from tidemill.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from tidemill.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls, count_page_unigrams
from tidemill.sources.tables import read_table

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
QUALITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 4096


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on five-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    ).drop("row_key")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans removed from each document for repeating fifty or more words of an earlier document.

    ``shares_passage`` is true if the document contains such a span or is the source of one in another document.
    """
    documents = read_table(spark, data_dir, "documents")
    repeats = find_repeats(documents)
    sources = repeats.select(
        F.col("source_id").alias("doc_id"), F.lit(True).alias("is_source")
    ).distinct()
    has_repeats = F.col("n_removed_words") > 0
    cleaned = remove_repeated_spans(documents, repeats).withColumn(
        "kept_sha256", F.sha2("text", 256)
    )
    return cleaned.join(sources, "doc_id", "left").select(
        "doc_id",
        has_repeats.alias("has_repeats"),
        F.coalesce("is_source", has_repeats).alias("shares_passage"),
        "n_words",
        "n_removed_words",
        "spans",
        "kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a classifier trained from those rules."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages, URL_RULES, count_page_unigrams(pages))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learnt from the labels, holding out a third of the ids."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=3)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _with_prediction(
        score_toxicity(documents, model), held_out, TOXICITY_THRESHOLD
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and report each document's line counts and text digest."""
    documents = read_table(spark, data_dir, "documents")
    cleaned = apply_bitmaps(documents, keep_bitmaps(documents, min_documents=10))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule counts and verdict, using ``source`` as the host column."""
    verdicts = evaluate_quality_by_host(
        read_table(spark, data_dir, "documents"), host="source"
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "host_failure_rate",
        "host_blocked",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on documents labelled good, holding out a fifth of the ids."""
    held_out = _in_fold(0, folds=5)
    trusted = read_table(spark, data_dir, "labels").where(
        (F.col("quality") == 1) & ~held_out
    )
    return _with_prediction(
        score_quality(read_table(spark, data_dir, "documents"), trusted),
        held_out,
        QUALITY_THRESHOLD,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the end-of-word BPE, and report digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    encoded = encode_documents(
        documents, read_tokenizer(WORD_BPE_FILE, tokenizer_dir), with_decoded=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def document_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and in SentencePiece tokens, and whether it exceeds ``CONTEXT_TOKENS``."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        read_tokenizer(PIECE_BPE_FILE, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain verbatim or paraphrased benchmark items."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        documents, find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _with_prediction(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
