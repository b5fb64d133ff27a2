"""Toxicity scoring based on fuzzy lexicon matches, weighted by context."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import Columns, WorkerSingleton, map_batches
from tidemill.llm.documents import (
    sample_by_hash,
    select_keyed_texts,
    select_texts,
    without,
)
from tidemill.llm.lexicon_learning import learn_lexicon
from tidemill.llm.mentions import ContextWeights, Lexicon, MentionFinder
from tidemill.llm.pu_learning import sigmoid
from tidemill.plans.lineage import materialize_and_clean_shuffle
from tidemill.plans.sizing import collect_bounded

MAX_TRAINING_ROWS = 20_000
TOXICITY_THRESHOLD = 0.7

_TYPICAL_WORD_COUNT = 200
_NEWTON_STEPS = 50
# Strength of the L2 regularization toward the default coefficients.
_PRIOR_PRECISION = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic regression. ``curve`` holds the intercept and the ``evidence`` and ``length`` weights.

    With the default coefficients, one plain mention makes a short text toxic, but a quoted mention does not.
    """

    lexicon: Lexicon
    context: ContextWeights = ContextWeights()
    curve: tuple[float, float, float] = (-4.0, 9.0, -1.0)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``n_mentions`` of lexicon terms and a ``score`` from 0 to 1 for each row.

    The score depends only on the full text, so identical texts get identical scores. Null and empty texts get the low
    score of a short text with no mentions.
    """
    intercept, evidence_weight, length_weight = model.curve
    log_odds = (
        intercept
        + evidence_weight * F.col("evidence")
        + length_weight * F.col("length")
    )
    score = 1 / (1 + F.exp(-log_odds))
    return _extract_features(documents, model).select(
        "doc_id", "row_key", "n_mentions", score.alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, keeping all columns."""
    return without(
        documents,
        materialize_and_clean_shuffle(
            score_toxicity(documents, model).where(F.col("score") >= threshold)
        ),
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    context: ContextWeights = ContextWeights(),
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit the lexicon and coefficients on at most ``max_rows`` labeled documents, sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Nulls are ignored, and a document with conflicting labels is
    toxic. Duplicate texts count once. Unless both classes are present, the lexicon is empty and nothing scores as toxic.
    """
    doc_labels = (
        labels.where(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("toxic"))
    )
    labeled_texts = select_texts(documents).join(
        F.broadcast(sample_by_hash(doc_labels, max_rows, "doc_id")), "doc_id"
    )
    examples = materialize_and_clean_shuffle(
        labeled_texts.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )
    model = ToxicityModel(learn_lexicon(examples), context)
    if not model.lexicon.terms:
        return model

    features = _extract_features(examples, model).join(
        F.broadcast(examples.select("doc_id", "toxic").distinct()), "doc_id"
    )
    columns = "evidence", "length", "toxic"
    table = collect_bounded(
        sample_by_hash(features, max_rows, "doc_id", *columns), max_rows
    )
    evidence, length, toxic = (table[name].to_numpy() for name in columns)
    coefficients = _fit_logistic_regression(
        np.column_stack((np.ones(len(toxic)), evidence, length)),
        toxic,
        np.array(model.curve),
    )
    return ToxicityModel(model.lexicon, context, tuple(coefficients.tolist()))


def _extract_features(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    finder = WorkerSingleton(
        documents.sparkSession, MentionFinder, model.lexicon, model.context
    )

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        mentions = finder.get().find(batch["text"])
        return {
            "n_mentions": np.bincount(mentions.rows, minlength=len(batch)),
            "evidence": np.log1p(
                np.bincount(mentions.rows, mentions.weights, len(batch))
            ),
            "length": np.log1p(mentions.n_words / _TYPICAL_WORD_COUNT),
        }

    schema = (
        "doc_id long, row_key long, n_mentions long, evidence double, length double"
    )
    return map_batches(select_keyed_texts(documents), featurize_batch, schema)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior_mean: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior centered on ``prior_mean``, using damped Newton steps."""
    coefficients = prior_mean.copy()
    for _ in range(_NEWTON_STEPS):
        scores = sigmoid(features @ coefficients)
        gradient = (scores - labels) @ features + _PRIOR_PRECISION * (
            coefficients - prior_mean
        )
        hessian = (
            features.T * scores * (1 - scores)
        ) @ features + _PRIOR_PRECISION * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients
