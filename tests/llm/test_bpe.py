from __future__ import annotations

import string
import sys
from functools import cache
from itertools import islice, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    load_sample_rows,
    generate_sentence,
)
from tests.support import assert_same_rows
from tidemill.llm import bpe_codec
from tidemill.llm.bpe import (
    split_content_defined_chunks,
    decode_documents,
    encode_documents,
)
from tidemill.llm.bpe_codec import BpeCodec
from tidemill.llm.documents import select_keyed_texts
from tidemill.llm.tokenizer_files import WORD_BPE_FILE, read_tokenizer

BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    "the",
    " The",
    "ing",
    "'s",
    "12",
    "<|endoftext|>",
    *"ÉeßΣ'!.  \n\xa0\x1c\u0301",
]


@cache
def codec_of(name):
    return BpeCodec(read_tokenizer(name))


def reference_tokenize(name, rows):
    tokenizer = Tokenizer.from_buffer(read_tokenizer(name))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len(ids), np.array(ids, "<u4").tobytes(), tokenizer.decode(
            ids, skip_special_tokens=False
        )


@pytest.mark.parametrize("name", [WORD_BPE_FILE, BYTE_BPE])
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=20, max_size=80).map("".join),
    st.sets(st.integers(0, 200)),
)
@settings(deadline=None, max_examples=150)
def test_chunked_encoding_matches_full_encoding_for_any_boundaries(
    name, text, split_points
):
    codec, data = codec_of(name), text.encode()
    boundaries = sorted(
        {len(text[:split_point].encode()) for split_point in split_points}
    )
    chunks = [
        (start, end, codec.encode(data[start:end]))
        for start, end in pairwise(boundaries)
    ]
    assert codec.encode_around(data, chunks) == codec.encode_whole(text)


def test_large_vocabulary_does_not_retain_per_word_objects():
    codec = BpeCodec(read_tokenizer(WORD_BPE_FILE))
    text = " ".join(
        map("".join, islice(product(string.ascii_lowercase, repeat=4), 200_000))
    ).encode()
    blocks_before = sys.getallocatedblocks()
    codec.encode(text)
    assert sys.getallocatedblocks() - blocks_before < 100_000


@pytest.mark.parametrize("name", [WORD_BPE_FILE, BYTE_BPE])
@pytest.mark.parametrize("slots", [1, 1_000])
def test_word_cache_handles_slot_collisions_and_full_buffer(monkeypatch, name, slots):
    monkeypatch.setattr(bpe_codec, "_PACKED_BYTES", 1_000)
    monkeypatch.setattr(bpe_codec, "_FREQUENT_WORDS", 2)
    monkeypatch.setattr(bpe_codec, "_SLOTS", slots)
    words = [
        (stem * 40)[:length]
        for stem in ("there", "é!", "Σq", "\U00010400")
        for length in range(1, 40)
    ]
    codec = BpeCodec(read_tokenizer(name))
    text = " ".join(f"{word} {word} {word}." for word in words + words[::-1])
    assert codec.encode(text.encode()) == codec.encode_whole(text)


def test_token_ids_and_decoded_text_match_reference_tokenizer(spark):
    rows = load_sample_rows() + EDGE_CASE_ROWS
    encoded_df = encode_documents(
        create_documents_df(spark, rows),
        read_tokenizer(WORD_BPE_FILE),
        with_decoded=True,
    )
    assert_same_rows(encoded_df, reference_tokenize(WORD_BPE_FILE, rows))


@pytest.mark.usefixtures("no_broadcasts")
def test_byte_level_encoding_round_trips_with_small_chunks(spark):
    rows = load_sample_rows()[:60] + EDGE_CASE_ROWS[:9] + EDGE_CASE_ROWS[10:]
    tokenizer = read_tokenizer(BYTE_BPE)
    encoded_df = encode_documents(
        create_documents_df(spark, rows), tokenizer, chunk_words=4
    )
    assert_same_rows(
        encoded_df, [row[:3] for row in reference_tokenize(BYTE_BPE, rows)]
    )
    assert_same_rows(
        decode_documents(encoded_df, tokenizer),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_content_defined_chunking_is_shift_resistant(spark):
    passage = generate_sentence("shared", 3_000)
    rows = [
        (1, f"{generate_sentence(1, 17)} {passage}"),
        (2, f"{generate_sentence(2, 90)} {passage} {generate_sentence(3, 40)}"),
    ]
    chunks = split_content_defined_chunks(
        select_keyed_texts(create_documents_df(spark, rows)), 64
    ).collect()
    doc2_fingerprints = {
        bytes(chunk.fingerprint) for chunk in chunks if chunk.doc_id == 2
    }
    doc1_chunk_sizes = {
        bytes(chunk.fingerprint): chunk.end - chunk.start
        for chunk in chunks
        if chunk.doc_id == 1
    }
    assert sum(doc1_chunk_sizes.values()) == len(rows[0][1])
    assert sum(
        doc1_chunk_sizes[fingerprint]
        for fingerprint in doc1_chunk_sizes.keys() & doc2_fingerprints
    ) > 0.85 * len(passage)
