"""URL filtering: explicit rules first, then naive Bayes over host and path words for URLs that match no rule.

Host names concatenate words, so they are segmented with the Viterbi algorithm under a unigram model. This lets what is
learned from ``cheapcasino`` generalize to ``casinobonus``. The word counts and classifier weights can be arbitrarily
large, so they are joined as DataFrames rather than shipped to tasks.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import or_zero, make_struct
from tidemill.llm.batches import Columns, map_batches
from tidemill.plans.lineage import materialize_and_clean_shuffle
from tidemill.plans.sizing import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
MAX_WORD_LENGTH = 24

_WORD_PATTERN = "[a-z]+"
# 63 is the maximum DNS label length. Longer runs of letters are segmented in chunks of this length.
_NAME_PATTERN = "[a-z]{1,63}"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>"
# The probability of an out-of-vocabulary word is divided by this factor for each letter.
_UNKNOWN_WORD_DECAY = 10
# Scores are summed as decimals so that the result does not depend on row order.
_DECIMAL_TYPE = "decimal(18,9)"


class UrlRule(NamedTuple):
    """A verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class NaiveBayes:
    """A model of the log odds of blocking: the ``prior`` plus a ``weight`` per occurrence of each known ``token``."""

    prior: float
    weights: DataFrame


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    unigrams: DataFrame,
    block_threshold: float = 0.9,
) -> DataFrame:
    """Classify each ``url``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_probability``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``. Both are empty if the
    URL is null or has no ``://``. The longest matching rule takes precedence, with ties going to the first one listed.
    URLs that match a rule train the classifier, which blocks any other URL with a probability of at least
    ``block_threshold``. It never blocks a URL with no known words, and blocks nothing unless both verdicts occur in
    the training data. ``unigrams`` has the columns ``word`` and ``occurrences``.
    """
    urls = materialize_and_clean_shuffle(_apply_rules(_parse_urls(pages), rules))
    # Digits are never used as features, so URLs that differ only in the digits of their path are scored once.
    url_patterns = materialize_and_clean_shuffle(
        urls.groupBy("host", "shape", "verdict").agg(F.count("*").alias("pages"))
    )
    tokens = materialize_and_clean_shuffle(_tokens(url_patterns, unigrams))
    model = fit_naive_bayes(url_patterns, tokens)

    grouped_weights = tokens.join(broadcast_if_small(model.weights), "token").groupBy(
        "host", "shape", "verdict"
    )
    log_odds = model.prior + F.sum(F.col("weight").cast(_DECIMAL_TYPE)).cast("double")
    scores = grouped_weights.agg(
        (1 / (1 + F.exp(-log_odds))).alias("block_probability")
    )
    scores = materialize_and_clean_shuffle(scores.drop("verdict").distinct())
    prediction = F.when(F.col("block_probability") >= block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return urls.join(broadcast_if_small(scores), ["host", "shape"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", prediction).alias("verdict"),
        "block_probability",
    )


def count_page_unigrams(pages: DataFrame) -> DataFrame:
    """Count each ``word`` (a lowercased run of ASCII letters) in the visible text of the ``html`` column."""
    visible_text = F.lower(F.regexp_replace("html", _MARKUP_PATTERN, " "))
    words = pages.select(
        F.explode(F.regexp_extract_all(visible_text, F.lit(_WORD_PATTERN), 0)).alias(
            "word"
        )
    )
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def segment_names(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Split each distinct ``name`` into its most likely ``words``, joining it only to the counts of its substrings."""
    unigrams = materialize_and_clean_shuffle(unigrams)
    total = unigrams.agg(or_zero(F.sum("occurrences"))).first()[0]
    name = F.col("name")

    def substrings_from(start: Column) -> Column:
        max_length = F.least(F.length(name) - start + 1, F.lit(MAX_WORD_LENGTH))
        return F.transform(
            F.sequence(F.lit(1), max_length), lambda length: name.substr(start, length)
        )

    substrings = F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(1), F.length(name)), substrings_from))
    )
    candidates = (
        names.select("name")
        .distinct()
        .select("name", F.explode(substrings).alias("word"))
    )
    entry = F.when(F.col("occurrences") > 0, F.struct("word", "occurrences"))
    counts = F.map_from_entries(F.collect_list(entry)).alias("counts")
    names_with_counts = (
        candidates.join(unigrams, "word", "left").groupBy("name").agg(counts)
    )

    def segment_batch(batch: pa.RecordBatch) -> Columns:
        rows = zip(batch["name"].to_pylist(), batch["counts"].to_pylist(), strict=True)
        return {
            "words": [viterbi_split(text, dict(counts), total) for text, counts in rows]
        }

    return map_batches(
        names_with_counts, segment_batch, "name string, words array<string>"
    )


def viterbi_split(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the segmentation that maximizes the product of word probabilities. Ties go to the longer last word."""

    def cost(word: str) -> float:
        log_count = (
            math.log(counts[word])
            if word in counts
            else -len(word) * math.log(_UNKNOWN_WORD_DECAY)
        )
        return math.log(total + _UNKNOWN_WORD_DECAY) - log_count

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = range(max(0, end - MAX_WORD_LENGTH), end)
        best.append(
            min((best[start][0] + cost(name[start:end]), start) for start in starts)
        )
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def fit_naive_bayes(examples: DataFrame, tokens: DataFrame) -> NaiveBayes:
    """Fit a multinomial naive Bayes model with add-one smoothing.

    Both inputs have a ``verdict`` column (null for unlabeled rows) and ``pages``, the number of pages a row represents.
    """
    counts = [
        or_zero(F.sum(F.when(F.col("verdict") == verdict, F.col("pages")))).alias(
            verdict
        )
        for verdict in (BLOCK, ALLOW)
    ]
    token_counts = materialize_and_clean_shuffle(
        tokens.where(F.col("verdict").isNotNull()).groupBy("token").agg(*counts)
    )
    blocked_pages, allowed_pages = examples.agg(*counts).first()
    if not blocked_pages or not allowed_pages:
        return NaiveBayes(
            0.0, token_counts.select("token", F.lit(0.0).alias("weight")).limit(0)
        )
    blocked_tokens, allowed_tokens, vocab_size = token_counts.agg(
        F.sum(BLOCK), F.sum(ALLOW), F.count("*")
    ).first()
    weight = F.log((F.col(BLOCK) + 1) / (blocked_tokens + vocab_size)) - F.log(
        (F.col(ALLOW) + 1) / (allowed_tokens + vocab_size)
    )
    return NaiveBayes(
        math.log(blocked_pages / allowed_pages),
        token_counts.select("token", weight.alias("weight")),
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.select(
        "page_id",
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        F.regexp_replace(F.lower(path), "[^a-z]+", " ").alias("shape"),
    )


def _apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    def match_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match,
            make_struct(rule=F.lit(rule.host + rule.path), verdict=F.lit(rule.verdict)),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<rule:string,verdict:string>"),
    )
    return urls.withColumn("winner", best_match).select(*urls.columns, "winner.*")


def _tokens(url_patterns: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return one row per word occurrence. The same word yields different tokens in the host and in the path."""
    parts = F.create_map(F.lit("host:"), F.col("host"), F.lit("path:"), F.col("shape"))
    names = url_patterns.select(
        "*", F.explode(parts).alias("part", "letters")
    ).withColumn(
        "name", F.explode(F.regexp_extract_all("letters", F.lit(_NAME_PATTERN), 0))
    )
    segmented = names.join(
        broadcast_if_small(
            materialize_and_clean_shuffle(segment_names(names, unigrams))
        ),
        "name",
    )
    words = segmented.withColumn("word", F.explode("words"))
    return words.select(*url_patterns.columns, F.concat("part", "word").alias("token"))
