"""Rule-based document quality filters, and host blocking based on each host's document failure rate.

Failure rates are noisy for hosts with few documents, so they are shrunk towards the mean across hosts using a beta
prior, which is estimated from the per-host rates by the method of moments (Kleinman 1973).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import map_batches
from tidemill.llm.documents import select_texts
from tidemill.llm.text_statistics import compute_basic_counts
from tidemill.llm.words import Words
from tidemill.plans.lineage import materialize_and_clean_shuffle
from tidemill.plans.sizing import broadcast_if_small

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_WEIGHT_RANGE = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Per-document quality thresholds, adapted from Rae et al. (2021).

    A document that fails a base rule is rejected. The other rules only contribute to its host's failure rate.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3, 10)

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (F.col("n_symbols") > self.max_symbols_per_word * n_words)
            | (F.col("n_dup_lines") > self.max_duplicate_line_share * F.col("n_lines"))
            | ~F.col("word_chars").between(min_length * n_words, max_length * n_words)
        )


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on a host's failure rate, with a ``mean`` and an effective sample size of ``weight`` documents."""

    mean: float
    weight: float

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        return (n_failures + self.mean * self.weight) / (n_documents + self.weight)


def evaluate_quality_by_host(
    documents: DataFrame,
    host: str,
    rules: QualityRules = QualityRules(),
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, counts, ``base_failed``, ``host_failure_rate``, ``host_blocked`` and ``kept``.

    ``host`` is the name of the domain or source column. A document is kept if it passes the base rules and its host
    is not blocked. A null or empty text has no words and so fails. A null host has no rate and is never blocked.
    Duplicate rows are counted separately, and a rate equal to ``max_failure_rate`` passes.
    """
    texts = select_texts(documents, F.col(host).cast("string").alias("host"))
    text_counts = materialize_and_clean_shuffle(
        map_batches(
            texts,
            lambda batch: compute_basic_counts(
                batch["text"], Words.verbatim(batch["text"])
            ),
            f"doc_id long, host string, {_COUNTS_SCHEMA}",
        )
    )
    verdicts = compute_host_verdicts(
        text_counts.select("host", rules.any_failed().alias("failed")), max_failure_rate
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return text_counts.join(broadcast_if_small(verdicts), "host", "left").select(
        *text_counts.columns,
        rules.base_failed().alias("base_failed"),
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        (~rules.base_failed() & ~is_blocked).alias("kept"),
    )


def compute_host_verdicts(
    rule_results: DataFrame, max_failure_rate: float
) -> DataFrame:
    """Aggregate rows of ``host`` and ``failed`` into each host's smoothed ``host_failure_rate`` and ``host_blocked``."""
    aggregations = F.count("*").alias("documents"), F.count_if("failed").alias(
        "failures"
    )
    host_counts = materialize_and_clean_shuffle(
        rule_results.where(F.col("host").isNotNull()).groupBy("host").agg(*aggregations)
    )
    rate = fit_beta_prior(host_counts).shrink(F.col("failures"), F.col("documents"))
    return host_counts.select(
        "host",
        rate.alias("host_failure_rate"),
        (rate > max_failure_rate).alias("host_blocked"),
    )


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Estimate the prior from per-host ``failures`` and ``documents``, weighting hosts equally regardless of size."""
    rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inverse_size = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHT_RANGE
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, max_weight)
    # Subtract ``mean_inverse_size``, the normalised sampling variance expected even if all hosts had the same true rate.
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    weight = 1 / correlation - 1 if correlation > 0 else max_weight
    return BetaPrior(mean, min(max(weight, min_weight), max_weight))
