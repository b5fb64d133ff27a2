"""A document quality classifier trained on positive examples only, with the corpus as the unlabelled set."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import to_list_array
from tidemill.llm.batches import Columns, map_batches
from tidemill.llm.documents import among, sample_by_hash, select_texts
from tidemill.llm.pu_learning import LinearModel, estimate_prior, fit_non_negative_pu
from tidemill.llm.text_statistics import extract_surface_features
from tidemill.plans.lineage import materialize_and_clean_shuffle
from tidemill.plans.sizing import collect_bounded

MAX_TRAINING_ROWS = 30_000


@dataclass(frozen=True)
class QualityModel:
    """A linear model over the output of ``extract_surface_features``, and the class prior used to fit it."""

    linear: LinearModel
    prior: float

    def score(self, features: Column) -> Column:
        terms = (
            features[index] * float(weight)
            for index, weight in enumerate(self.linear.weights)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.linear.intercept))))


def score_quality(
    documents: DataFrame,
    trusted: DataFrame,
    *,
    prior: float | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1, higher for texts like those with ids in ``trusted``.

    The score depends only on the full text, so identical texts score the same; null and empty texts are scored as
    having no words. Null and duplicate trusted ids are ignored. With no trusted documents, every score is 0.5.
    """
    features = materialize_and_clean_shuffle(extract_document_features(documents))
    model = fit_quality_model(features, trusted, prior=prior, max_rows=max_rows)
    return features.select("doc_id", model.score(F.col("features")).alias("score"))


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` for each input row."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        matrix = extract_surface_features(batch["text"])
        return {
            "features": to_list_array(
                matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
            )
        }

    return map_batches(
        select_texts(documents), featurize_batch, "doc_id long, features array<double>"
    )


def fit_quality_model(
    features: DataFrame,
    trusted: DataFrame,
    *,
    prior: float | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit on hash-based samples of the trusted documents and the full corpus, each of at most ``max_rows`` rows.

    The fraction of high-quality documents is estimated unless ``prior`` is given.
    """
    n_features = extract_surface_features(pa.array([""])).shape[1]

    def collect_sample(df: DataFrame) -> np.ndarray:
        sample = collect_bounded(
            sample_by_hash(df, max_rows, "doc_id", "features"), max_rows
        )
        return (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_features)
        )

    positives = collect_sample(among(features, trusted.select("doc_id")))
    unlabelled = collect_sample(features)
    prior = estimate_prior(positives, unlabelled) if prior is None else prior
    return QualityModel(fit_non_negative_pu(positives, unlabelled, prior), prior)
