"""Latent semantic indexing for matching a set of queries against all passages of a corpus.

A passage is a sliding window of 32 words with a stride of 16. Words are hashed into buckets and weighted by TF-IDF,
with frequencies counted over the whole corpus. The latent space is spanned by the leading right singular vectors of a
matrix that stacks all corpus passages and the queries with equal total weight. They are computed by randomised SVD
(Halko, Martinsson and Tropp 2011), using distributed products with a Gram matrix built in one pass over all passages.
Words that appear in no query cannot contribute to a similarity, so they get no column and only affect a passage's
norm. The remaining columns are ordered from common to rare words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
)
from tidemill.llm.batches import WorkerSingleton, sum_over_batches
from tidemill.llm.gram import multiply_gram, compute_gram_tiles
from tidemill.llm.term_matrix import TermMatrix
from tidemill.llm.words import Words
from tidemill.plans.lineage import temporary_table

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
MAX_QUERY_WORDS = 2 * PASSAGE_WORDS

_NUM_BUCKETS = 1 << 20
_PADDING_BUCKET = _NUM_BUCKETS
_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Passages:
    """The word buckets of a batch, stored in padded ``blocks`` of half a passage each.

    Passage ``i`` consists of block ``firsts[i]`` and the next block, and begins at word ``starts[i]`` of text
    ``rows[i]``.
    """

    blocks: np.ndarray
    firsts: np.ndarray
    rows: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Passages:
        block_counts = np.maximum(-(-words.counts // STRIDE), 2)
        offsets = lengths_to_offsets(block_counts)
        blocks = np.full((offsets[-1], STRIDE), _PADDING_BUCKET, np.int32)
        blocks.ravel()[concat_ranges(offsets[:-1] * STRIDE, words.counts)] = (
            _hash_to_buckets(words.hashes)
        )
        first_blocks = concat_ranges(offsets[:-1], block_counts - 1)
        rows = offsets_to_row_indices(lengths_to_offsets(block_counts - 1))
        return cls(blocks, first_blocks, rows, (first_blocks - offsets[rows]) * STRIDE)

    def buckets(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.hstack(
            (self.blocks[self.firsts[indices]], self.blocks[self.firsts[indices] + 1])
        )

    def holding(self, words: Words, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last passage that contains each of the given word positions in the batch."""
        return (
            np.searchsorted(
                words.offsets[self.rows] + self.starts, positions, side="right"
            )
            - 1
        )


@dataclass(frozen=True)
class TfIdf:
    """The ``idf`` and matrix column of each bucket. Column 0 represents all words that appear in no query."""

    idf: np.ndarray
    columns: np.ndarray

    def norms(self, buckets: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each row's TF-IDF vector, plus an epsilon so that empty rows are non-zero."""
        sorted_buckets = np.sort(buckets, axis=1).ravel()
        width = buckets.shape[1]
        squared_idf = self.idf.take(sorted_buckets) ** 2
        is_first = run_start_mask(sorted_buckets)
        is_first[::width] = True
        dup_idx = np.flatnonzero(~is_first)
        prior_counts = (
            dup_idx + 1 - np.maximum.accumulate(dup_idx * is_first[dup_idx - 1])
        )
        cross_terms = np.bincount(
            dup_idx // width, 2 * prior_counts * squared_idf[dup_idx], len(buckets)
        )
        return (
            np.sqrt(
                squared_idf.reshape(buckets.shape).sum(axis=1, dtype=np.float64)
                + cross_terms
            )
            + 1e-9
        )

    def terms(self, buckets: np.ndarray) -> TermMatrix:
        """Return the term matrix of the query words in each row of buckets."""
        return TermMatrix.of(self.columns.take(buckets))

    def weighted(self, matrix: np.ndarray) -> np.ndarray:
        """Scale each row of ``matrix``, which has one row per term column, by the IDF of its word."""
        buckets = np.flatnonzero(self.columns != 0)
        idf = np.zeros((len(matrix), 1), matrix.dtype)
        idf[self.columns[buckets], 0] = self.idf[buckets]
        return np.multiply(matrix, idf, order="C")


@dataclass(frozen=True)
class LatentIndex:
    """The singular vectors (``basis``) and the queries projected onto them (``probes``).

    Each probe is scaled so that its query's own text has cosine 1, regardless of how much was lost to truncation.
    """

    weights: TfIdf
    basis: np.ndarray
    probes: np.ndarray

    def search(
        self, passages: Passages, norms: np.ndarray, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and query indices of all pairs with a similarity of at least ``min_cosine``.

        ``norms`` are the norms of the passages' TF-IDF vectors, which are the same for all indexes of one corpus.
        """
        block_vectors = self.weights.terms(passages.blocks).times(self._word_vectors)
        latent = block_vectors[:-1] + block_vectors[1:]
        # A dot product is at most the product of the norms, which prunes passages that lie mostly outside the space.
        upper_bound = np.sqrt(
            np.vecdot(latent, latent)[passages.firsts]
            * np.vecdot(self.probes, self.probes).max()
        )
        candidates = np.flatnonzero(
            upper_bound >= (min_cosine - _ROUNDING_TOLERANCE) * norms
        )
        latent = latent.take(passages.firsts[candidates], axis=0)
        latent /= norms[candidates, None].astype(latent.dtype)
        candidate_idx, query_idx = np.divmod(
            np.flatnonzero(latent @ self.probes.T >= min_cosine), len(self.probes)
        )
        return candidates[candidate_idx], query_idx

    @cached_property
    def _word_vectors(self) -> np.ndarray:
        return self.weights.weighted(self.basis)


@dataclass(frozen=True)
class Corpus:
    """The corpus data needed to build an index: per-bucket ``idf``, the ``texts``, and the passage count ``size``."""

    idf: np.ndarray
    texts: DataFrame
    size: int

    @classmethod
    def of(cls, texts: DataFrame) -> Corpus:
        """Compute corpus statistics over all ``texts``. Each index built from the corpus scans them once more."""

        def count_frequencies(totals: np.ndarray, batch: pa.RecordBatch) -> None:
            passages = Passages.of(Words.folded(batch["text"]))
            blocks = np.sort(passages.blocks, axis=1)
            np.add.at(
                totals,
                blocks[
                    (np.diff(blocks, prepend=-1) != 0) & (blocks != _PADDING_BUCKET)
                ],
                1.0,
            )
            totals[_PADDING_BUCKET:] += len(blocks), len(passages.firsts)

        totals = sum_over_batches(
            texts.select("text"), count_frequencies, (_NUM_BUCKETS + 2,)
        )
        frequencies = totals[:-1]
        n_blocks = max(totals[_PADDING_BUCKET], 1)
        idf = np.log((n_blocks + 2) / (frequencies + 1)).astype(np.float32)
        idf[_PADDING_BUCKET] = 0
        return cls(idf, texts.select("text"), int(totals[-1]))


def build_index(
    corpus: Corpus, queries: Sequence[np.ndarray], rank: int
) -> LatentIndex:
    """Index queries, each given as the hashes of up to ``MAX_QUERY_WORDS`` words, in at most ``rank`` dimensions."""
    buckets = np.full((len(queries), MAX_QUERY_WORDS), _PADDING_BUCKET, np.int32)
    for row, hashes in zip(buckets, queries, strict=True):
        row[: len(hashes)] = _hash_to_buckets(hashes)
    vocabulary = np.unique(buckets[buckets != _PADDING_BUCKET])
    columns = np.zeros(_NUM_BUCKETS + 1, np.int32)
    columns[vocabulary[np.argsort(corpus.idf[vocabulary], kind="stable")]] = (
        1 + np.arange(len(vocabulary))
    )
    tf_idf = TfIdf(corpus.idf, columns)

    basis = _compute_singular_vectors(corpus, tf_idf, buckets, rank).astype(np.float32)
    latent = (
        tf_idf.terms(buckets).times(tf_idf.weighted(basis))
        / tf_idf.norms(buckets)[:, None]
    )
    probes = latent / np.maximum((latent**2).sum(axis=1, keepdims=True), 1e-9)
    return LatentIndex(tf_idf, basis, probes.astype(np.float32))


def _hash_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes & np.uint64(_NUM_BUCKETS - 1)


def _compute_passage_gram(texts: DataFrame, tf_idf: TfIdf) -> DataFrame:
    """Compute the Gram matrix of all passages' word counts, with each passage divided by its TF-IDF norm."""
    shared_tf_idf = WorkerSingleton.of(texts.sparkSession, tf_idf)

    def extract_passages(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        local_tf_idf = shared_tf_idf.get()
        passages = Passages.of(Words.folded(batch["text"]))
        scales = np.zeros(len(passages.blocks) - 1)
        scales[passages.firsts] = 1 / local_tf_idf.norms(passages.buckets())
        return local_tf_idf.columns.take(passages.blocks), scales**2

    return compute_gram_tiles(texts, extract_passages, tf_idf.columns.max() + 1)


def _compute_singular_vectors(
    corpus: Corpus, tf_idf: TfIdf, queries: np.ndarray, rank: int
) -> np.ndarray:
    n_terms = tf_idf.columns.max() + 1
    terms = tf_idf.terms(queries)
    norms = tf_idf.norms(queries)

    # Sample in bucket order so that a word's random initialisation does not depend on its frequency.
    sketch = np.empty((n_terms, min(rank + _OVERSAMPLING, n_terms)))
    sketch[np.append(0, tf_idf.columns[tf_idf.columns != 0])] = np.random.default_rng(
        0
    ).standard_normal(sketch.shape)
    with temporary_table(_compute_passage_gram(corpus.texts, tf_idf)) as tiles:
        for _ in range(_POWER_ITERATIONS + 1):
            subspace = np.linalg.qr(sketch).Q
            factor = tf_idf.weighted(subspace)
            query_product = terms.transposed_times(
                terms.times(factor) / norms[:, None] ** 2, n_terms
            ) / len(queries)
            sketch = tf_idf.weighted(
                multiply_gram(tiles, factor) / max(corpus.size, 1) + query_product
            )
    _, eigenvectors = np.linalg.eigh(subspace.T @ sketch)
    vectors = subspace @ eigenvectors[:, ::-1][:, :rank]
    vectors[0] = 0
    return vectors
