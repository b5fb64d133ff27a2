"""BPE encoding with chunk-level deduplication, and decoding.

Texts are split by content-defined chunking: a rolling hash over the last few words picks the boundaries, so a passage
is split the same way wherever it appears. Chunks that occur more than once in the corpus are encoded once and joined
back to the documents that contain them. Each document then encodes only its remaining text and fixes up the tokens at
chunk boundaries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import window_hashes
from tidemill.llm.batches import Columns, WorkerSingleton, map_batches
from tidemill.llm.bpe_codec import TOKEN_ID_DTYPE, BpeCodec
from tidemill.llm.documents import (
    left_join_results,
    select_keyed_texts,
    inner_join_results,
)
from tidemill.llm.words import Words
from tidemill.plans.lineage import materialize_and_clean_shuffle, settled

_ROLLING_HASH_WORDS = 3
# Chunks shorter than this fraction of the mean chunk size are merged into the next chunk.
_MIN_CHUNK_FRACTION = 1 / 16
_VALIDATION_TEXT = "It's 2 o'clock,  and\tall\n\nis well — déjà vu!\n"


def encode_documents(
    documents: DataFrame,
    tokenizer_json: bytes,
    *,
    chunk_words: int = 128,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers).

    ``tokenizer_json`` is a definition in the JSON format of the ``tokenizers`` library; see ``BpeCodec`` for the
    supported types. The ids exactly match encoding the whole text without adding special tokens, regardless of the
    mean chunk size ``chunk_words``. Null or empty texts produce no tokens. ``with_decoded`` adds the ``decoded`` text
    in the same pass.
    """
    driver_codec = BpeCodec(tokenizer_json)
    if driver_codec.encode(_VALIDATION_TEXT.encode()) != driver_codec.encode_whole(
        _VALIDATION_TEXT
    ):
        raise ValueError(
            "this tokenizer does not encode words independently, so its chunks cannot be reused"
        )
    codec = WorkerSingleton(documents.sparkSession, BpeCodec, tokenizer_json)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        rows = zip(
            batch["text"].cast(pa.large_binary()).to_pylist(),
            batch["chunks"].to_pylist(),
            strict=True,
        )
        token_ids = [
            codec.get().encode_around(text, map(dict.values, chunks or ()))
            for text, chunks in rows
        ]
        columns = {
            "n_tokens": [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in token_ids],
            "token_ids": token_ids,
        }
        return columns | (
            {"decoded": codec.get().decode(token_ids)} if with_decoded else {}
        )

    texts = select_keyed_texts(documents)
    schema = "doc_id long, n_tokens long, token_ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(
        left_join_results(texts, _encode_shared_chunks(texts, codec, chunk_words)),
        encode_batch,
        schema,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_json: bytes) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text of ``token_ids``, including special tokens. Null decodes to empty."""
    codec = WorkerSingleton(encoded_df.sparkSession, BpeCodec, tokenizer_json)
    tokens_df = encoded_df.select(
        F.col("doc_id").cast("long"),
        F.coalesce("token_ids", F.lit(b"")).alias("token_ids"),
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {"decoded": codec.get().decode(batch["token_ids"].to_pylist())}

    return map_batches(tokens_df, decode_batch, "doc_id long, decoded string")


def split_content_defined_chunks(texts: DataFrame, chunk_words: int) -> DataFrame:
    """Split keyed texts into chunks, each with ``start`` and ``end`` byte offsets and a 128-bit ``fingerprint``."""

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.verbatim(batch["text"])
        is_boundary = window_hashes(words.hashes[:-1], _ROLLING_HASH_WORDS) < np.uint64(
            2**64 // chunk_words - 1
        )
        split_points = np.flatnonzero(is_boundary) + _ROLLING_HASH_WORDS
        split_points = split_points[
            words.rows[split_points] == words.rows[split_points - _ROLLING_HASH_WORDS]
        ]
        prev_splits = np.maximum(
            np.concatenate(([0], split_points))[:-1],
            words.offsets[words.rows[split_points]],
        )
        split_points = split_points[
            split_points - prev_splits >= _MIN_CHUNK_FRACTION * chunk_words
        ]

        byte_offsets = np.sort(
            np.concatenate((words.text_starts, words.starts[split_points]))
        )
        rows = np.searchsorted(words.text_starts, byte_offsets[:-1], side="right") - 1
        starts = byte_offsets[:-1]
        ends = np.minimum(byte_offsets[1:], words.text_starts[rows + 1] - 1)
        return {
            "doc_id": batch["doc_id"].take(rows),
            "row_key": batch["row_key"].take(rows),
            "start": starts - words.text_starts[rows],
            "end": ends - words.text_starts[rows],
            "fingerprint": [
                xxhash.xxh3_128_digest(words.data[span])
                for span in map(slice, starts, ends)
            ],
        }

    chunks = map_batches(
        texts,
        chunk_batch,
        "doc_id long, row_key long, start long, end long, fingerprint binary",
    )
    return chunks.where("start < end")


@settled
def _encode_shared_chunks(
    texts: DataFrame, codec: WorkerSingleton[BpeCodec], chunk_words: int
) -> DataFrame:
    """Encode each duplicated chunk once and return, per document, its duplicated ``chunks`` in order with their ids."""
    chunks = materialize_and_clean_shuffle(
        split_content_defined_chunks(texts, chunk_words)
    )
    location = F.struct("doc_id", "row_key", "start", "end")
    chunk_counts = chunks.groupBy("fingerprint").agg(
        F.count("*").alias("uses"), F.min(location).alias("first")
    )
    shared_chunks = chunk_counts.where("uses > 1").select("first.*", "fingerprint")
    chunk_struct = F.struct("start", "end", "fingerprint")
    chunks_to_encode = shared_chunks.groupBy("doc_id", "row_key").agg(
        F.collect_list(chunk_struct).alias("own")
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        rows = zip(
            batch["text"].cast(pa.large_binary()).to_pylist(),
            batch["own"].to_pylist(),
            strict=True,
        )
        return {
            "fingerprint": batch["own"].flatten().field("fingerprint"),
            "ids": [
                codec.get().encode(text[span["start"] : span["end"]])
                for text, spans in rows
                for span in spans
            ],
        }

    encoded_chunks = materialize_and_clean_shuffle(
        map_batches(
            inner_join_results(texts, materialize_and_clean_shuffle(chunks_to_encode)),
            encode_batch,
            "fingerprint binary, ids binary",
        )
    )
    by_document = chunks.join(encoded_chunks, "fingerprint").groupBy(
        "doc_id", "row_key"
    )
    return by_document.agg(
        F.sort_array(F.collect_set(F.struct("start", "end", "ids"))).alias("chunks")
    )
