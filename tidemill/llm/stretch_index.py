"""Shingle index that pairs text segments with every earlier segment that could be the source of their remaining words.

A repeated passage starts and ends with a shingle from its source and matches that source's shingles at most positions.
This allows prefix filtering: a segment's rarest shingles are selected as probes until the rest cannot form such a
passage around a remaining word. Any source that would remove more words must then contain a probe, and a frequent
passage that has already been removed generates no candidate pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import (
    count_covering_intervals,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    sorted_distinct,
)
from tidemill.llm.batches import Columns, map_batches
from tidemill.llm.compact_windows import RepeatConfig
from tidemill.llm.documents import among, inner_join_results
from tidemill.llm.tallies import (
    HashAggregation,
    map_with_totals,
    matches,
    make_combiner,
)
from tidemill.llm.words import Words
from tidemill.plans.lineage import materialize_and_clean_shuffle

_SHINGLE_DTYPE = np.dtype("<i8")


@dataclass(frozen=True)
class SegmentIndex:
    """Materialized segments (``stretches``) with their shingles, and the shingles ``shared`` across documents.

    ``uncut`` holds the segments that still have words not marked for removal. Its ``seen`` column lists the shingles
    that also occur in an earlier document.
    """

    stretches: DataFrame
    shared: DataFrame
    uncut: DataFrame
    repeats: RepeatConfig

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        bounds: DataFrame,
        removed_spans: DataFrame,
        config: RepeatConfig,
    ) -> SegmentIndex:
        """Build the index from ``bounds``: ``doc_id``, ``row_key``, ``start`` and ``end`` per hash key ``stretch``."""
        segments = materialize_and_clean_shuffle(
            _extract_segment_shingles(texts, bounds, config)
        )
        summary = materialize_and_clean_shuffle(_summarize_shared_shingles(segments))
        shared = summary.select(
            F.col("doc_id").alias("first_id"), F.inline("introduced")
        )
        remaining_keys = materialize_and_clean_shuffle(
            _with_removed_spans(segments, removed_spans)
            .where(_has_remaining_words(config))
            .select("stretch")
        )
        seen = summary.where(F.size("seen") > 0).select("stretch", "seen")
        return cls(
            segments,
            shared,
            materialize_and_clean_shuffle(
                among(segments, remaining_keys).join(seen, "stretch")
            ),
            config,
        )

    def only(self, segment_keys: DataFrame) -> SegmentIndex:
        """Return a copy of the index that generates probes only for the materialized ``segment_keys``."""
        return replace(self, uncut=among(self.uncut, segment_keys))

    def probes(self, removed_spans: DataFrame) -> DataFrame:
        """Return the probes needed to find repeats beyond ``removed_spans``.

        Each row has the segment key ``stretch``, its ``size``, a probe ``shingle`` and its posting-list signature
        ``company``.
        """
        config = self.repeats

        def select_probes(batch: pa.RecordBatch) -> Columns:
            (seen, seen_offsets), (spans, span_offsets) = flatten_list_array(
                batch["seen"]
            ), flatten_list_array(batch["cuts"])
            seen = np.split(seen.to_numpy(), seen_offsets[1:-1])
            spans = np.split(
                np.column_stack([field.to_numpy() for field in spans.flatten()]),
                span_offsets[1:-1],
            )
            columns = (
                batch["shingles"].to_pylist(),
                batch["start"].to_pylist(),
                seen,
                spans,
            )
            probes = [
                _select_probe_shingles(
                    np.frombuffer(shingles, _SHINGLE_DTYPE),
                    row_seen,
                    row_spans - start,
                    config,
                )
                for shingles, start, row_seen, row_spans in zip(*columns, strict=True)
            ]
            return _repeat_columns_per_shingle(batch, probes, "stretch", "size")

        segments = _with_removed_spans(self.uncut, removed_spans).withColumn(
            "size", F.col("end") - F.col("start")
        )
        probes = map_batches(
            segments, select_probes, "stretch long, size long, shingle long"
        )
        probes = probes.join(self.shared.hint("shuffle_hash"), "shingle")
        return probes.groupBy("stretch", "size", "company").agg(
            F.min("shingle").alias("shingle")
        )

    def holders(self, probes: DataFrame) -> DataFrame:
        """Return the posting list for each ``company`` in the materialized ``probes``.

        Each row has the ``company``, its ``first_id``, and the ``stretch`` and ``doc_id`` of one segment in the list.
        """
        probe_shingles = materialize_and_clean_shuffle(
            probes.groupBy("company")
            .agg(F.min("shingle").alias("shingle"))
            .select("shingle")
        )
        postings = among(
            _explode_distinct_shingles(self.stretches), probe_shingles
        ).join(among(self.shared, probe_shingles), "shingle")
        return postings.select("company", "first_id", "stretch", "doc_id")


def _with_removed_spans(segments: DataFrame, removed_spans: DataFrame) -> DataFrame:
    spans = removed_spans.groupBy("doc_id", "row_key").agg(
        F.collect_set(F.struct("start", "end")).alias("cuts")
    )
    overlapping = F.filter(
        "cuts",
        lambda span: (span["start"] < F.col("end")) & (span["end"] > F.col("start")),
    )
    return segments.join(spans, ["doc_id", "row_key"], "left").withColumn(
        "cuts", overlapping
    )


def _has_remaining_words(config: RepeatConfig) -> Column:
    trailing_words = config.shingle_words - 1

    def extend_coverage(covered_end: Column, span: Column) -> Column:
        return F.greatest(
            covered_end,
            F.when(span["start"] <= covered_end, span["end"] + trailing_words),
        )

    return F.col("cuts").isNull() | (
        F.aggregate(F.sort_array("cuts"), F.col("start"), extend_coverage)
        < F.col("end") + trailing_words
    )


def _extract_segment_shingles(
    texts: DataFrame, bounds: DataFrame, config: RepeatConfig
) -> DataFrame:
    def slice_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = Words.ascii_lower(batch["text"]).shingles(
            config.shingle_words
        )
        flat_bounds, bound_offsets = flatten_list_array(batch["bounds"])
        keys, starts, ends = (field.to_numpy() for field in flat_bounds.flatten())
        ranges = (
            np.column_stack((starts, ends))
            + np.repeat(offsets[:-1], np.diff(bound_offsets))[:, None]
        )
        id_columns = {
            name: np.repeat(batch[name].to_numpy(), np.diff(bound_offsets))
            for name in ("doc_id", "row_key")
        }
        segment_shingles = [
            shingles[start:end].tobytes() for start, end in ranges.tolist()
        ]
        return id_columns | {
            "stretch": keys,
            "start": starts,
            "end": ends,
            "shingles": segment_shingles,
        }

    bounds_list = F.collect_list(F.struct("stretch", "start", "end")).alias("bounds")
    texts_with_bounds = inner_join_results(
        texts,
        materialize_and_clean_shuffle(
            bounds.groupBy("doc_id", "row_key").agg(bounds_list)
        ),
    )
    return map_batches(
        texts_with_bounds,
        slice_shingles,
        "stretch long, doc_id long, row_key long, start long, end long, shingles binary",
    )


def _summarize_shared_shingles(segments: DataFrame) -> DataFrame:
    """Split each segment's shared shingles into first occurrences (``introduced``) and those ``seen`` earlier.

    A seen shingle is encoded as its frequency level (log2 of the number of segments that contain it) and its rank by
    value within the segment. An introduced shingle comes with ``company``, the signature of its posting list.
    Shingles with the same signature occur in the same segments, so one of them can serve as the probe for all.
    """

    def build_entries(partition: pa.Table) -> np.ndarray:
        doc_ids, keys, shingles = _repeat_columns_per_shingle(
            partition, _distinct_shingles(partition), "doc_id", "stretch"
        ).values()
        return np.column_stack(
            (shingles, doc_ids, doc_ids, np.ones_like(doc_ids), keys)
        )

    def classify_shingles(partition: pa.Table, totals: np.ndarray) -> Columns:
        segment_shingles, (shingles, first_ids, _, frequencies, signatures) = (
            _distinct_shingles(partition),
            totals.T,
        )
        offsets = lengths_to_offsets(
            [len(row_shingles) for row_shingles in segment_shingles]
        )
        positions, total_indices = matches(np.concatenate(segment_shingles), totals)
        rows = offsets_to_row_indices(offsets)[positions]
        is_seen = first_ids[total_indices] < partition["doc_id"].to_numpy()[rows]
        levels = np.log2(frequencies[total_indices]).astype(np.int64)
        seen = (levels << 32 | positions - offsets[rows])[is_seen]
        first_indices = np.flatnonzero(~is_seen)[
            np.sort(np.unique(total_indices[~is_seen], return_index=True)[1])
        ]
        introduced = pa.StructArray.from_arrays(
            [shingles, signatures], ["shingle", "company"]
        ).take(total_indices[first_indices])
        return {
            "stretch": partition["stretch"],
            "doc_id": partition["doc_id"],
            "seen": to_list_array(seen, np.searchsorted(positions[is_seen], offsets)),
            "introduced": to_list_array(
                introduced, np.searchsorted(positions[first_indices], offsets)
            ),
        }

    combine = make_combiner(np.minimum, np.maximum, np.add, np.bitwise_xor)
    aggregation = HashAggregation(
        5, build_entries, combine, lambda totals: totals[:, 1] < totals[:, 2]
    )
    schema = "stretch long, doc_id long, seen array<long>, introduced array<struct<shingle:long,company:long>>"
    return map_with_totals(
        segments, F.col("end") - F.col("start"), aggregation, classify_shingles, schema
    )


def _explode_distinct_shingles(segments: DataFrame) -> DataFrame:
    """Return one row per distinct shingle in each segment."""

    def explode_batch(batch: pa.RecordBatch) -> Columns:
        return _repeat_columns_per_shingle(
            batch, _distinct_shingles(batch), "stretch", "doc_id"
        )

    schema = "stretch long, doc_id long, shingle long"
    return map_batches(
        segments.select("stretch", "doc_id", "shingles"), explode_batch, schema
    )


def _distinct_shingles(batch: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [
        sorted_distinct(np.frombuffer(shingles, _SHINGLE_DTYPE))
        for shingles in batch["shingles"].to_pylist()
    ]


def _repeat_columns_per_shingle(
    batch: pa.RecordBatch | pa.Table, shingles: list[np.ndarray], *column_names: str
) -> dict[str, np.ndarray]:
    counts = [len(row_shingles) for row_shingles in shingles]
    repeated_columns = {
        name: np.repeat(batch[name].to_numpy(), counts) for name in column_names
    }
    return repeated_columns | {"shingle": np.concatenate(shingles)}


def _select_probe_shingles(
    shingles: np.ndarray,
    seen: np.ndarray,
    removed_spans: np.ndarray,
    config: RepeatConfig,
) -> np.ndarray:
    """Select probes so that the source of any passage extending beyond ``removed_spans`` contains at least one."""
    trailing_words = config.shingle_words - 1
    remaining_prefix_sum = lengths_to_offsets(
        count_covering_intervals(
            np.maximum(removed_spans[:, 0], 0),
            removed_spans[:, 1] + trailing_words,
            len(shingles) + trailing_words,
        )
        == 0
    )
    levels_by_rank = np.zeros(len(shingles), np.int64)
    levels_by_rank[seen & 0xFFFFFFFF] = seen >> 32
    levels = levels_by_rank[np.searchsorted(sorted_distinct(shingles), shingles)]
    positions = np.flatnonzero(levels)
    is_probe = np.zeros(len(shingles), bool)
    while len(positions):
        ends = _find_dense_range_ends(positions, config.threshold)
        is_candidate = (ends - positions >= config.width) & (
            remaining_prefix_sum[ends + trailing_words]
            > remaining_prefix_sum[positions]
        )
        if not is_candidate.any():
            break
        positions = positions[positions < np.maximum.accumulate(ends * is_candidate)]
        is_rarest = levels[positions] == levels[positions].min()
        is_probe[positions[is_rarest]] = True
        positions = positions[~is_rarest]
    return sorted_distinct(shingles[is_probe])


def _find_dense_range_ends(positions: np.ndarray, min_density: float) -> np.ndarray:
    """For each sorted position, return the exclusive end of the longest dense range that starts there.

    A range is dense if its last element is in ``positions`` and they make up at least ``min_density`` of it.
    """
    surplus = np.arange(len(positions)) - min_density * positions
    reverse_indices = np.searchsorted(
        np.maximum.accumulate(surplus[::-1]), surplus - (1 - min_density) - 1e-6
    )
    return positions[::-1][reverse_indices] + 1
