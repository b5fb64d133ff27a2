"""Detect benchmark contamination in documents, including paraphrased items.

Every passage in the corpus is compared with the benchmark items in a latent semantic space. Exact n-grams are also
looked up by hash, because a run of common words contributes little to cosine similarity. Word-level alignment runs only
on the candidates from either search, in the task that read the text, so texts are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import or_zero
from tidemill.llm.arrays import lengths_to_offsets, sorted_distinct, window_hashes
from tidemill.llm.batches import Columns, WorkerSingleton, map_batches
from tidemill.llm.documents import left_join_results, select_keyed_texts, without
from tidemill.llm.latent_space import (
    MAX_QUERY_WORDS,
    PASSAGE_WORDS,
    Corpus,
    LatentIndex,
    Passages,
    build_index,
)
from tidemill.llm.run_index import NgramIndex
from tidemill.llm.words import Words
from tidemill.plans.lineage import materialize_and_clean_shuffle, settled

# Approximate limits: the sections a latent space can distinguish per dimension, and the size of a section in bytes.
_SECTIONS_PER_DIMENSION = 2
_SECTION_BYTES = 8 * MAX_QUERY_WORDS

_LEAKS_SCHEMA = "doc_id long, row_key long, item_id long, overlap double"


@dataclass(frozen=True)
class SearchConfig:
    """Candidate search settings: the ``rank`` of the latent space and the minimum cosine similarity.

    A benchmark with more than twice ``rank`` items is split into blocks. Each block has its own latent space, which
    takes one read of the corpus to fit. Each search pass over the corpus handles ``blocks_per_pass`` blocks, which
    bounds the broadcast size: about 12 MB per block by default.
    """

    rank: int = 128
    min_cosine: float = 0.25
    blocks_per_pass: int = 16


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds that decide whether a benchmark item matches a span of text.

    Their longest common subsequence must have at least ``min_words`` words, or be the whole item, and cover the
    fraction ``min_overlap`` of the item. ``min_overlap_with_answer`` is sufficient if the answer appears verbatim; an
    item without an answer is treated as a cloze whose last ``cloze_words`` words are the answer. An exact match of
    ``verbatim_words`` consecutive words always counts. Items shorter than ``min_item_words`` words are ignored, as they
    are too common to indicate contamination.
    """

    min_overlap: float = 0.55
    min_overlap_with_answer: float = 0.35
    min_words: int = 8
    verbatim_words: int = 13
    cloze_words: int = 3
    min_item_words: int = 4

    def overlap(self, section: BenchmarkSection, span: np.ndarray) -> float | None:
        """Return the fraction of the section's words that appear in order in the span, or None if it is not a match."""
        lcs_length = common_subsequence_length(section.words.tolist(), span.tolist())
        ratio = lcs_length / len(section.words)
        is_match = lcs_length >= min(self.min_words, len(section.words)) and (
            ratio >= self.min_overlap
            or (
                ratio >= self.min_overlap_with_answer
                and _has_common_ngram(section.answer, span, len(section.answer))
            )
            or (
                lcs_length >= self.verbatim_words
                and _has_common_ngram(section.words, span, self.verbatim_words)
            )
        )
        return ratio if is_match else None

    def shortest_run(self, section: BenchmarkSection) -> int:
        """Return the length of the shortest n-gram of the section that counts as a match on its own."""
        num_words = len(section.words)
        lengths = range(min(self.min_words, num_words), num_words)
        return next(
            (
                n
                for n in lengths
                if n >= self.verbatim_words or n / num_words >= self.min_overlap
            ),
            num_words,
        )


class BenchmarkSection(NamedTuple):
    """A benchmark item, or part of a long one, and its answer, both stored as word hashes."""

    item_id: int | None
    words: np.ndarray
    answer: np.ndarray


class _IndexBlock(NamedTuple):
    """A block of sections and the latent index that uses them as its queries."""

    sections: list[BenchmarkSection]
    latent: LatentIndex


@settled
def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: SearchConfig = SearchConfig(),
    evidence: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Return one row per document and matched item: ``doc_id``, ``row_key``, ``item_id`` and the maximum ``overlap``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Case and punctuation are ignored. Null and empty
    texts never match. Duplicate rows in either input yield one row; identical items with distinct ids are all reported.
    """
    texts = select_keyed_texts(documents)
    corpus = Corpus.of(texts)
    leak_dfs = [documents.sparkSession.createDataFrame([], _LEAKS_SCHEMA).limit(0)]
    for item_tables in _iter_item_blocks(benchmark, search):
        blocks = [
            _IndexBlock(
                sections,
                build_index(
                    corpus, [section.words for section in sections], search.rank
                ),
            )
            for items in item_tables
            if (sections := split_into_sections(items, evidence))
        ]
        if blocks:
            leak_dfs.append(
                materialize_and_clean_shuffle(
                    _scan_for_leaks(texts, blocks, search.min_cosine, evidence)
                )
            )
    by_pair = reduce(DataFrame.union, leak_dfs).groupBy("doc_id", "row_key", "item_id")
    return by_pair.agg(F.max("overlap").alias("overlap"))


def flag_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched item count ``n_items`` and maximum ``overlap``."""
    leak_stats = leaks.groupBy("doc_id", "row_key").agg(
        F.count("*").alias("n_items"), F.max("overlap").alias("best")
    )
    return left_join_results(
        select_keyed_texts(documents).drop("text"),
        materialize_and_clean_shuffle(leak_stats),
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        or_zero("n_items").alias("n_items"),
        or_zero("best").alias("overlap"),
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the documents that match no benchmark item, keeping all columns."""
    return without(documents, materialize_and_clean_shuffle(leaks))


def split_into_sections(
    items: pa.Table, evidence: MatchCriteria
) -> list[BenchmarkSection]:
    """Split items into searchable sections. A long item's sections overlap so that each verbatim n-gram fits in one."""
    overlap_words = min(evidence.verbatim_words, PASSAGE_WORDS) - 1
    questions, answers = (
        Words.folded(items[name].combine_chunks()) for name in ("text", "answer")
    )
    hashes_per_item = (
        np.split(words.hashes, words.offsets[1:])[:-1] for words in (questions, answers)
    )
    return [
        BenchmarkSection(
            item_id, part, answer if len(answer) else words[-evidence.cloze_words :]
        )
        for item_id, words, answer in zip(
            items["item_id"].to_pylist(), *hashes_per_item, strict=True
        )
        if len(words) >= evidence.min_item_words
        for part in _split_with_overlap(words, overlap_words)
    ]


def _split_with_overlap(words: np.ndarray, overlap_words: int) -> list[np.ndarray]:
    if len(words) <= MAX_QUERY_WORDS:
        return [words]
    starts = np.arange(len(words) - overlap_words)
    start_groups = np.array_split(
        starts, math.ceil(len(starts) / (MAX_QUERY_WORDS - overlap_words))
    )
    return [words[group[0] : group[-1] + overlap_words + 1] for group in start_groups]


def common_subsequence_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, packing each DP table row into one integer (Hyyrö 2004)."""
    position_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(left):
        position_masks[word] |= 1 << position
    row = full_mask = (1 << len(left)) - 1
    for word in filter(position_masks.__contains__, right):
        matches = row & position_masks[word]
        row = ((row + matches) | (row - matches)) & full_mask
    return len(left) - row.bit_count()


def _has_common_ngram(left: np.ndarray, right: np.ndarray, length: int) -> bool:
    return not set(window_hashes(left, length).tolist()).isdisjoint(
        window_hashes(right, length).tolist()
    )


def _iter_item_blocks(
    benchmark: DataFrame, search: SearchConfig
) -> Iterator[list[pa.Table]]:
    """Hash-partition the distinct items into blocks sized for one latent space, and collect them one pass at a time."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    text, answer = (
        F.make_valid_utf8(F.coalesce(col.cast("string"), F.lit("")))
        for col in (F.col("text"), answer)
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), text.alias("text"), answer.alias("answer")
    ).distinct()
    estimated_sections = F.ceil(
        F.octet_length(F.concat_ws(" ", "text", "answer")) / _SECTION_BYTES
    )
    num_blocks = math.ceil(
        items.agg(or_zero(F.sum(estimated_sections))).first()[0]
        / (_SECTIONS_PER_DIMENSION * search.rank)
    )
    bucketed_items = items.withColumn(
        "block", F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks))
    )
    for first_block in range(0, num_blocks, search.blocks_per_pass):
        block_ids = range(
            first_block, min(first_block + search.blocks_per_pass, num_blocks)
        )
        pass_items = bucketed_items.where(F.col("block").isin(*block_ids)).toArrow()
        sorted_items = pass_items.sort_by(
            [(name, "ascending") for name in items.columns]
        )
        yield [
            sorted_items.filter(pc.equal(sorted_items["block"], block_id))
            for block_id in block_ids
        ]


def _candidates(
    words: Words, blocks: list[_IndexBlock], ngram_index: NgramIndex, min_cosine: float
) -> Iterator[tuple[int, BenchmarkSection, np.ndarray]]:
    """Yield (row, section, context words) for each passage that is similar to a section or starts one of its n-grams.

    ``ngram_index`` must number the sections consecutively across all blocks.
    """
    passages = Passages.of(words)
    sections = [section for block in blocks for section in block.sections]
    norms = blocks[0].latent.weights.norms(passages.buckets())
    positions, section_ids = ngram_index.search(words)
    pairs = [passages.holding(words, positions) << 32 | section_ids]
    for block, block_offset in zip(
        blocks,
        lengths_to_offsets([len(block.sections) for block in blocks[:-1]]),
        strict=True,
    ):
        similar_passages, section_ids = block.latent.search(passages, norms, min_cosine)
        pairs.append(similar_passages << 32 | block_offset + section_ids)
    passage_ids, section_ids = np.divmod(
        sorted_distinct(np.concatenate(pairs)), 1 << 32
    )
    for row, start, section_id in zip(
        passages.rows[passage_ids].tolist(),
        passages.starts[passage_ids],
        section_ids,
        strict=True,
    ):
        section, doc_words = (
            sections[section_id],
            words.hashes[words.offsets[row] : words.offsets[row + 1]],
        )
        yield row, section, doc_words[
            max(start - len(section.words), 0) : start
            + PASSAGE_WORDS
            + len(section.words)
        ]


def _scan_for_leaks(
    texts: DataFrame,
    blocks: list[_IndexBlock],
    min_cosine: float,
    evidence: MatchCriteria,
) -> DataFrame:
    sections = [section for block in blocks for section in block.sections]
    ngram_lengths = [
        min(evidence.shortest_run(section), evidence.verbatim_words)
        for section in sections
    ]
    indexes = WorkerSingleton.of(
        texts.sparkSession,
        (blocks, NgramIndex.of([section.words for section in sections], ngram_lengths)),
    )

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        max_overlaps: dict[tuple[int, int | None], float] = {}
        for row, section, span in _candidates(
            Words.folded(batch["text"]), *indexes.get(), min_cosine
        ):
            if overlap := evidence.overlap(section, span):
                max_overlaps[row, section.item_id] = max(
                    overlap, max_overlaps.get((row, section.item_id), 0)
                )
        matched_rows = batch.take(
            pa.array([row for row, _ in max_overlaps], pa.int64())
        )
        return {
            "doc_id": matched_rows["doc_id"],
            "row_key": matched_rows["row_key"],
            "item_id": [item_id for _, item_id in max_overlaps],
            "overlap": list(max_overlaps.values()),
        }

    return map_batches(texts, scan_batch, _LEAKS_SCHEMA)
