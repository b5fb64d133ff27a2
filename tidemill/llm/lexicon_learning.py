"""Learning a lexicon of abusive terms from labelled texts.

Candidates are words and stems significantly associated with the toxic label. Many of these associations are due to
chance or to near-duplicates of a single toxic text. To filter them out, each toxic text splits one vote among its
strongest candidates, and a term is kept only if it receives a minimum share of the votes of the texts that contain it.
Stems are a fallback for when there are too few labels to establish individual words: a text may vote for a stem only
if it is not already explained by candidate words.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import sorted_distinct
from tidemill.llm.batches import Columns, WorkerSingleton, map_batches
from tidemill.llm.lexicon import STEM_WILDCARD
from tidemill.llm.mentions import ContextWeights, Lexicon, MentionFinder
from tidemill.llm.words import Words
from tidemill.plans.sizing import collect_bounded

MAX_TERMS = 10_000
MAX_ALLOWLIST_WORDS = 50_000

_STEM_LENGTHS = range(3, 8)
# Distinct words with a stem needed for a text to contain that stem, and candidate words needed to explain a text.
_MIN_SUPPORT = 2
_MIN_PRECISION = 0.8
# Minimum log-likelihood ratio for a candidate, corresponding to a p-value of about 0.001.
_MIN_STRENGTH = 6.0
# A text votes for every candidate with at least this fraction of the strength of its strongest candidate.
_RUNNER_UP_RATIO = 0.3
_MIN_VOTE_SHARE = 0.05


def learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn a lexicon from a materialised table with a ``text`` column and a boolean ``toxic`` column.

    The lexicon is empty unless both labels occur.
    """
    toxic_rate = examples.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not toxic_rate or toxic_rate == 1:
        return Lexicon(())
    terms = _select_terms_by_vote(
        examples.where("toxic"), _candidates(examples, toxic_rate)
    )
    return Lexicon(terms, _build_allowlist(examples, terms))


def _term_incidence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the distinct (text, term) pairs as two index arrays, plus the terms. A term is a word or a stem."""
    words = Words.folded(texts)
    indices, vocabulary = words.vocabulary()
    pairs = [sorted_distinct(words.rows << 32 | indices)]
    terms = [vocabulary]
    rows, word_ids = np.divmod(pairs[0], 1 << 32)
    lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(
            vocabulary, length, 2**31, STEM_WILDCARD
        ).dictionary_encode()
        stem_ids = sum(map(len, terms)) + stems.indices.to_numpy()[word_ids]
        stem_pairs, word_counts = np.unique(
            (rows << 32 | stem_ids)[lengths >= length], return_counts=True
        )
        pairs.append(stem_pairs[word_counts >= _MIN_SUPPORT])
        terms.append(stems.dictionary)
    return *np.divmod(np.concatenate(pairs), 1 << 32), pa.concat_arrays(terms).cast(
        pa.string()
    )


def _candidates(examples: DataFrame, toxic_rate: float) -> pa.Table:
    """Return the ``MAX_TERMS`` strongest terms as ``term``, ``in_toxic`` (number of toxic texts) and ``strength``."""

    def count_terms(batch: pa.RecordBatch) -> Columns:
        rows, term_ids, terms = _term_incidence(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        in_toxic, in_clean = (
            np.bincount(term_ids[mask], minlength=len(terms))
            for mask in (is_toxic, ~is_toxic)
        )
        seen_ids = np.flatnonzero(in_toxic + in_clean)
        return {
            "term": terms.take(seen_ids),
            "in_toxic": in_toxic[seen_ids],
            "in_clean": in_clean[seen_ids],
        }

    partial_counts = map_batches(
        examples, count_terms, "term string, in_toxic long, in_clean long"
    )
    counts = partial_counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in ("in_toxic", "in_clean")]
    )
    n_toxic = F.col("in_toxic")
    n_clean = F.col("in_clean")
    strength = sum(
        F.when(
            observed > 0,
            observed * (F.log(observed / (n_toxic + n_clean)) - math.log(base_rate)),
        ).otherwise(0)
        for observed, base_rate in ((n_toxic, toxic_rate), (n_clean, 1 - toxic_rate))
    )
    high_precision = counts.where(
        n_toxic >= max(_MIN_PRECISION, toxic_rate) * (n_toxic + n_clean)
    )
    significant = high_precision.select(
        "term", "in_toxic", strength.alias("strength")
    ).where(F.col("strength") >= _MIN_STRENGTH)
    return collect_bounded(
        significant.orderBy(F.desc("strength"), "term").limit(MAX_TERMS), MAX_TERMS
    )


def _select_terms_by_vote(
    toxic_examples: DataFrame, candidates: pa.Table
) -> tuple[str, ...]:
    candidate_terms = candidates["term"].combine_chunks()
    strengths = candidates["strength"].to_numpy()
    is_word = ~pc.ends_with(candidate_terms, STEM_WILDCARD).to_numpy(
        zero_copy_only=False
    )

    def compute_votes(batch: pa.RecordBatch) -> Columns:
        rows, term_ids, terms = _term_incidence(batch["text"])
        candidate_ids = (
            pc.index_in(terms, candidate_terms).fill_null(-1).to_numpy()[term_ids]
        )
        rows = rows[candidate_ids >= 0]
        candidate_ids = candidate_ids[candidate_ids >= 0]
        is_explained = (
            np.bincount(rows[is_word[candidate_ids]], minlength=len(batch))
            >= _MIN_SUPPORT
        )
        is_eligible = is_word[candidate_ids] | ~is_explained[rows]
        rows = rows[is_eligible]
        candidate_ids = candidate_ids[is_eligible]
        max_strength = np.zeros(len(batch))
        np.maximum.at(max_strength, rows, strengths[candidate_ids])
        gets_vote = strengths[candidate_ids] >= _RUNNER_UP_RATIO * max_strength[rows]
        return {
            "number": candidate_ids[gets_vote],
            "votes": 1 / np.bincount(rows[gets_vote])[rows[gets_vote]],
        }

    votes = map_batches(toxic_examples, compute_votes, "number int, votes double")
    totals = collect_bounded(
        votes.groupBy("number").agg(F.round(F.sum("votes"), 6).alias("votes")),
        MAX_TERMS,
    )
    voted_candidates = candidates.take(totals["number"])
    has_enough_votes = (
        totals["votes"].to_numpy()
        >= _MIN_VOTE_SHARE * voted_candidates["in_toxic"].to_numpy()
    )
    return tuple(sorted(voted_candidates["term"].filter(has_enough_votes).to_pylist()))


def _build_allowlist(examples: DataFrame, terms: tuple[str, ...]) -> tuple[str, ...]:
    """Return the words that fuzzy-match a term but occur in multiple texts, most of them clean."""
    finder = WorkerSingleton(
        examples.sparkSession, MentionFinder, Lexicon(terms), ContextWeights()
    )

    def find_fuzzy_matches(batch: pa.RecordBatch) -> Columns:
        matches = finder.get().find(batch["text"])
        mentions = pa.table(
            {"row": matches.rows, "word": matches.spellings.cast(pa.string())}
        ).filter(matches.edits > 0)
        rows, words = (
            column.combine_chunks()
            for column in mentions.group_by(["row", "word"]).aggregate([]).columns
        )
        return {"word": words, "toxic": batch["toxic"].take(rows)}

    by_word = map_batches(
        examples, find_fuzzy_matches, "word string, toxic boolean"
    ).groupBy("word")
    counts = by_word.agg(
        F.count_if(~F.col("toxic")).alias("in_clean"),
        F.count_if("toxic").alias("in_toxic"),
    )
    mostly_clean = counts.where("in_clean > greatest(1, in_toxic)").orderBy(
        F.desc("in_clean"), "word"
    )
    return tuple(
        collect_bounded(mostly_clean.limit(MAX_ALLOWLIST_WORDS), MAX_ALLOWLIST_WORDS)[
            "word"
        ].to_pylist()
    )
