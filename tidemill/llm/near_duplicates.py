"""Near-duplicate detection with bottom-k MinHash sketches.

1. Hash each text's shingles with a single hash function and keep the smallest hashes as its sketch. Identical sets are
   deduplicated, so a group of exact duplicates costs the same as one document.
2. Use an inverted index on the retained hashes to group overlapping sets into candidate cells of bounded size.
3. Within each cell, estimate pairwise similarities from union sketches, which prunes most candidates.
4. Verify the remaining candidates on their full sets. Each cell emits only a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import (
    find_component_roots,
    flatten_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tidemill.llm.batches import Columns, map_batches
from tidemill.llm.documents import (
    among,
    select_keyed_texts,
    inner_join_results,
    pack_rows,
    without,
)
from tidemill.llm.link_groups import connected_components, with_component_id
from tidemill.llm.sketch_lists import (
    compute_set_prefixes,
    build_pivot_cells,
    build_postings,
    build_remaining_cells,
)
from tidemill.llm.sketches import SimilarityConfig, count_pairwise_overlaps
from tidemill.plans.lineage import materialize_and_clean_shuffle, settled

_MEMBERS_SCHEMA = "members array<struct<set_id:long,group:long>>"


@settled
def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace and only A to Z are lowercased; shingles are compared by 64-bit hash.
    ``component_id`` is the smallest id in the connected component, and the row with that id is ``kept``. A null text or
    one with no words matches nothing. Ids only label the groups: every row is treated as a separate document, duplicate
    rows get identical results, and a group's id is null only if all of its ids are null.
    """
    texts = select_keyed_texts(documents)
    sketches = materialize_and_clean_shuffle(
        _build_shingle_sets(texts, similarity, similarity.sketch_size)
    )
    sets = _deduplicate_sets(sketches)
    groups = _cluster_similar_sets(texts, sets, similarity)

    grouped_sets = materialize_and_clean_shuffle(
        with_component_id(
            sets.select("set_id", "fingerprint", "first_id"), groups, "set_id", "group"
        )
    )
    group_min_ids = materialize_and_clean_shuffle(
        grouped_sets.groupBy("group").agg(F.min("first_id").alias("smallest_id"))
    )
    component_id = F.least("smallest_id", "doc_id")
    return sketches.join(
        grouped_sets.join(group_min_ids, "group"), "fingerprint", "left"
    ).select(
        "doc_id",
        "row_key",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each group's smallest-id document with all its columns, once even if its row is duplicated."""
    row_counts = (
        near_duplicate_groups(documents, similarity)
        .groupBy("doc_id", "row_key", "kept")
        .count()
    )
    duplicate_keys = materialize_and_clean_shuffle(
        row_counts.where("not kept or count > 1").drop("count")
    )
    deduplicated_rows = inner_join_results(
        pack_rows(documents), duplicate_keys.where("kept")
    ).select("original.*")
    return without(documents, duplicate_keys).union(deduplicated_rows)


def _build_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig, max_hashes: int | None = None
) -> DataFrame:
    """Return each text's shingle count, 128-bit ``fingerprint`` and ``hashes`` (all, or the smallest ``max_hashes``)."""

    def hash_shingles(batch: pa.RecordBatch) -> Columns:
        sets = similarity.shingle_sets(batch["text"])
        return {
            "n_shingles": [len(hashes) for hashes in sets],
            "fingerprint": [
                xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets
            ],
            "hashes": [hashes[:max_hashes] for hashes in sets],
        }

    schema = "doc_id long, row_key long, n_shingles long, fingerprint binary, hashes array<long>"
    return map_batches(texts, hash_shingles, schema)


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    by_fingerprint = sketches.where("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles", F.col("hashes").alias("sketch")
    )
    sets = by_fingerprint.agg(
        F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key")
    )
    return materialize_and_clean_shuffle(
        sets.withColumn("set_id", F.monotonically_increasing_id())
    )


def _cluster_similar_sets(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    set_prefixes = compute_set_prefixes(sets, similarity)
    postings = build_postings(set_prefixes)
    full_sets = _build_shingle_sets(
        among(texts, set_prefixes.select("row_key")).distinct(), similarity
    ).select("fingerprint", "hashes")
    full_sets = materialize_and_clean_shuffle(
        full_sets.join(
            set_prefixes.select("fingerprint", "set_id"), "fingerprint"
        ).drop("fingerprint")
    )

    def find_edges(cells: DataFrame) -> DataFrame:
        return _verify_candidates(
            _refine_cells_by_sketch(cells, set_prefixes, similarity),
            full_sets,
            similarity,
        )

    groups = connected_components(find_edges(build_pivot_cells(postings)))
    if postings.where("blocks > 1").isEmpty():
        return groups
    return connected_components(
        find_edges(build_remaining_cells(postings, groups)).union(groups)
    )


def _refine_cells_by_sketch(
    cells: DataFrame, set_prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split each cell into the connected components of the pairs that pass the sketch filter."""

    def find_candidate_pairs(members: pa.StructArray) -> np.ndarray:
        sketches, sketch_offsets = flatten_list_array(members.field("sketch"))
        prefixes, prefix_offsets = flatten_list_array(members.field("prefix"))
        positions = members.field("place").to_numpy()
        groups = members.field("group").to_numpy()
        # Skip pairs that share a rarer hash; they are compared in that hash's posting list.
        rarer_hashes = prefixes.to_numpy()[
            concat_ranges(prefix_offsets[:-1], positions)
        ]
        should_compare = (
            count_pairwise_overlaps(rarer_hashes, lengths_to_offsets(positions)) == 0
        ) & (groups[:, None] != groups)
        if not should_compare.any():
            return should_compare
        return should_compare & similarity.plausible(
            sketches.to_numpy(), sketch_offsets, members.field("n_shingles").to_numpy()
        )

    payload = set_prefixes.select(
        "set_id", "n_shingles", "sketch", F.col("prefix.value").alias("prefix")
    )
    members = _explode_members(cells).join(payload, "set_id")
    return _split_cells(
        members.withColumn("place", F.array_position("prefix", F.col("value")) - 1),
        find_candidate_pairs,
    )


def _verify_candidates(
    cells: DataFrame, full_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates on their full sets and return ``src``, ``dst`` edges that span each resulting component."""

    def find_similar_pairs(members: pa.StructArray) -> np.ndarray:
        hashes, offsets = flatten_list_array(members.field("hashes"))
        return similarity.linked(hashes.to_numpy(), offsets)

    clusters = _split_cells(
        _explode_members(cells.distinct()).join(full_sets, "set_id"), find_similar_pairs
    )
    return clusters.select(
        F.array_min("members.set_id").alias("src"),
        F.explode("members.set_id").alias("dst"),
    )


def _explode_members(cells: DataFrame) -> DataFrame:
    cell_key = F.struct(
        *[F.xxhash64(F.lit(half), "members").alias(half) for half in ("high", "low")]
    )
    return cells.select(
        cell_key.alias("cell"), F.inline("members"), *cells.drop("members").columns
    )


def _split_cells(
    members: DataFrame, adjacency_fn: Callable[[pa.StructArray], np.ndarray]
) -> DataFrame:
    """Group rows by ``cell`` and return the ``members`` of each connected component with at least two members."""

    def iter_components(cell: pa.StructArray) -> Iterator[list[tuple[int, int]]]:
        roots = find_component_roots(
            len(cell), *np.nonzero(np.triu(adjacency_fn(cell), 1))
        )
        set_ids = cell.field("set_id").to_numpy()
        groups = cell.field("group").to_numpy()
        for root in np.flatnonzero(np.bincount(roots) > 1):
            yield sorted(
                zip(
                    set_ids[roots == root].tolist(),
                    groups[roots == root].tolist(),
                    strict=True,
                )
            )

    def split_batch(batch: pa.RecordBatch) -> Columns:
        rows, offsets = flatten_list_array(batch["rows"])
        return {
            "members": [
                component
                for start, end in pairwise(offsets)
                for component in iter_components(rows[start:end])
            ]
        }

    cell_rows = members.groupBy("cell").agg(
        F.collect_list(F.struct(*members.drop("cell").columns)).alias("rows")
    )
    return map_batches(cell_rows.select("rows"), split_batch, _MEMBERS_SCHEMA)
