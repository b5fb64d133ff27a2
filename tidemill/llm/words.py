"""Vectorized word tokenization and shingling for a batch of texts, using 64-bit hashes."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemill.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    window_hashes,
)

WHITESPACE = b" \t\n\v\f\r"

_WORD_BYTE_TABLE = bytes(byte not in WHITESPACE for byte in range(256))
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII punctuation in UTF-8, as (lead byte, min second byte, max second byte, length). Covers the Latin-1 symbols,
# the General Punctuation block and the CJK Symbols and Punctuation block.
_MULTIBYTE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)
_BLOCK_BYTES = 8
_BLOCK_MASKS = np.array(
    [256**length - 1 for length in range(_BLOCK_BYTES + 1)], np.uint64
)


class Words:
    """The words in a batch of texts, delimited by ASCII whitespace.

    ``data`` is the concatenation of all texts, each preceded by one space. ``starts`` and ``ends`` are byte positions
    in it. The words of text ``i`` have indices from ``offsets[i]`` up to, but not including, ``offsets[i + 1]``.
    """

    def __init__(self, data: bytes, text_starts: np.ndarray):
        self.data = data
        self.text_starts = text_starts
        in_word = np.frombuffer(data.translate(_WORD_BYTE_TABLE), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.offsets)

    @classmethod
    def verbatim(cls, texts: pa.Array) -> Words:
        return cls(*_concat_texts(texts))

    @classmethod
    def ascii_lower(cls, texts: pa.Array) -> Words:
        """Tokenize after lowercasing ASCII letters only, which preserves the original byte positions."""
        data, text_starts = _concat_texts(texts)
        return cls(data.lower(), text_starts)

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Tokenize after Unicode lowercasing, treating punctuation as whitespace."""
        data, text_starts = _concat_texts(pc.utf8_lower(texts))
        return cls(_replace_punctuation_with_spaces(data), text_starts)

    def without_punctuation(self) -> Words:
        """Retokenize with punctuation treated as whitespace, preserving byte positions."""
        return Words(_replace_punctuation_with_spaces(self.data), self.text_starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed over all its bytes in 8-byte blocks."""
        blocks = np.ndarray(
            len(self.data) - _BLOCK_BYTES + 1, "<u8", self.data, strides=1
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _BLOCK_MASKS[np.minimum(lengths, _BLOCK_BYTES)]
        )
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64

        long_words = np.flatnonzero(lengths > _BLOCK_BYTES)
        extra_block_counts = (lengths[long_words] - 1) // _BLOCK_BYTES
        word_indices = np.repeat(long_words, extra_block_counts)
        byte_offsets = (
            concat_ranges(np.ones_like(extra_block_counts), extra_block_counts)
            * _BLOCK_BYTES
        )
        extra_blocks = (
            blocks[self.starts[word_indices] + byte_offsets]
            & _BLOCK_MASKS[
                np.minimum(lengths[word_indices] - byte_offsets, _BLOCK_BYTES)
            ]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(extra_blocks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(extra_block_counts)[:-1],
        )
        return mix64(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles within each text, in order, and the per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return window_hashes(self.hashes, width)[
            concat_ranges(self.offsets[:-1], counts)
        ], lengths_to_offsets(counts)

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_values``, which must not contain a space."""
        mask = np.frombuffer(
            self.data.translate(bytes(byte in byte_values for byte in range(256))), bool
        )
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.text_starts))

    def vocabulary(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the distinct words as strings."""
        word_bytes = pa.py_buffer(self.data.translate(None, WHITESPACE))
        offsets = pa.py_buffer(lengths_to_offsets(self.ends - self.starts))
        word_strings = pa.Array.from_buffers(
            pa.large_string(), len(self.starts), [None, offsets, word_bytes]
        )
        encoded = word_strings.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    lengths = np.fromiter(map(len, encoded_texts), np.int64, len(encoded_texts))
    return (
        b" ".join([b"", *encoded_texts, b" " * _BLOCK_BYTES]),
        lengths_to_offsets(lengths + 1) + 1,
    )


def _replace_punctuation_with_spaces(text_bytes: bytes) -> bytes:
    data = np.frombuffer(text_bytes.translate(_PUNCTUATION_TO_SPACE), np.uint8).copy()
    for lead_byte, min_second_byte, max_second_byte, length in _MULTIBYTE_PUNCTUATION:
        positions = np.flatnonzero(data == lead_byte)
        positions = positions[
            (data[positions + 1] >= min_second_byte)
            & (data[positions + 1] <= max_second_byte)
        ]
        data[positions[:, None] + np.arange(length)] = ord(" ")
    return data.tobytes()


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of all texts as one array, and the per-text offsets."""
    text_list = pa.LargeListArray.from_arrays(
        [0, len(texts)], texts.cast(pa.large_string())
    )
    joined = pc.binary_join(text_list, pa.scalar("", pa.large_string()))[0].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )
