"""Encode text spans and merge separately encoded spans so that the result matches whole-text encoding.

Token ids are stored as bytes, four per id and little-endian, the same layout that training data loaders memory-map.
"""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidemill.llm.arrays import to_list_array, lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

# The characters with Unicode's White_Space property.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_WITH_LEADING_SPACE = re.compile(
    f"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]++|[{_WHITESPACE_CHARS}]++"
)
# Matches only words that end in a visible ASCII character, which cannot be any kind of whitespace.
_WORD_END = re.compile(rb"[!-~](?=\s)")
_LAST_WORD_END = re.compile(rb".*[!-~](?=\s)", re.DOTALL)
# A plain word is the most common case: a space, ASCII or Latin-1 letters, and optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"( [{_LETTERS}]+)([{_TRAILING_PUNCTUATION}]*)")
_INITIAL_SEARCH_WINDOW = 16
_FREQUENT_WORDS = 40_000
_MAX_CACHED_LENGTH = 32
_SLOTS = 1 << 20
_PACKED_BYTES = 1 << 23
# Safe as a delimiter because this byte never occurs in valid UTF-8.
_END_OF_WORD = b"\xff"


class _WordTokenCache(dict):
    """A memory-bounded cache from words to token ids.

    Only the first words seen, which tend to be the frequent ones, become dict entries. The rest are packed into one
    buffer, which uses far less memory than Python objects and is cleared when full. A word's hash slot stores the
    offset and length of its record in that buffer.
    """

    def __init__(self, encode_fn: Callable[[str], bytes]):
        self._encode = encode_fn
        self._packed = bytearray()
        self._slots = memoryview(np.zeros(_SLOTS, np.uint32))

    def __missing__(self, word: str) -> bytes:
        if len(word) > _MAX_CACHED_LENGTH:
            return self._encode(word)
        if len(self) < _FREQUENT_WORDS:
            return self.setdefault(word, self._encode(word))
        buffer = self._packed
        key = word.encode() + _END_OF_WORD
        slot = hash(word) % _SLOTS
        if (entry := self._slots[slot]) and buffer.startswith(key, start := entry >> 8):
            return bytes(buffer[start + len(key) : start + (entry & 0xFF)])
        ids = self._encode(word)
        if len(buffer) >= _PACKED_BYTES:
            buffer.clear()
            self._slots.obj.fill(0)
        if len(record := key + ids) <= 0xFF:
            self._slots[slot] = len(buffer) << 8 | len(record)
            buffer += record
        return ids


def _plain_spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a ``str.translate`` table that normalizes and pre-tokenizes plain words, or an empty one if none can."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(
        set(content) <= set(f" {_LETTERS}{_TRAILING_PUNCTUATION}")
        for content in added_tokens
    ):
        return {}
    char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
    char_map[ord(" ")] = "".join(pre_tokenize(" a")).removesuffix(char_map[ord("a")])
    word = f" {_LETTERS}{_LETTERS[::-1]}"
    is_equivalent = all(
        pre_tokenize(word + punct) == [word.translate(char_map), *pre_tokenize(punct)]
        for punct in _TRAILING_PUNCTUATION
    )
    return char_map if is_equivalent else {}


class BpeCodec:
    """Wraps a tokenizer from the ``tokenizers`` library, without adding special tokens, truncating or padding.

    Tokens must not span a word and the whitespace after it, and the tokenizer must not add a prefix to the text.
    Byte-level BPE and BPE with end-of-word suffixes meet these requirements.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._plain_spelling = self._tokenizer.model, _plain_spelling(
            self._tokenizer
        )
        self._word_ids = _WordTokenCache(self._encode_word)
        self._tokens = pa.array(
            map(
                self._tokenizer.id_to_token,
                range(max(self._tokenizer.get_vocab().values()) + 1),
            )
        )

    def encode_whole(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        ).tobytes()

    def encode(self, text: bytes) -> bytes:
        """Encode word by word using the cache. The result matches ``encode_whole``."""
        return b"".join(
            map(
                self._word_ids.__getitem__,
                _WORD_WITH_LEADING_SPACE.findall(text.decode()),
            )
        )

    def encode_around(
        self, text: bytes, encoded_chunks: Iterable[tuple[int, int, bytes]]
    ) -> bytes:
        """Encode a text, reusing already encoded chunks given in order as ``(start, end, ids)``."""
        ids, offset = bytearray(), 0
        for start, end, chunk_ids in encoded_chunks:
            self._append(ids, text, offset, start, self.encode(text[offset:start]))
            self._append(ids, text, start, end, chunk_ids)
            offset = end
        self._append(ids, text, offset, len(text), self.encode(text[offset:]))
        return bytes(ids)

    def decode(self, encodings: list[bytes]) -> pa.Array:
        """Decode token id sequences to text, including special tokens."""
        if self._tokenizer.decoder is not None:
            sequences = [
                np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encodings
            ]
            return pa.array(
                [
                    self._tokenizer.decode(ids, skip_special_tokens=False)
                    for ids in sequences
                ],
                pa.string(),
            )
        # Without a decoder, the library joins tokens with spaces.
        tokens = self._tokens.take(np.frombuffer(b"".join(encodings), TOKEN_ID_DTYPE))
        return pc.binary_join(
            to_list_array(
                tokens,
                lengths_to_offsets(
                    [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encodings]
                ),
            ),
            " ",
        )

    def _encode_word(self, word: str) -> bytes:
        """Encode one word. Plain words skip normalization and pre-tokenization, which cost far more than the merges."""
        if not (plain_match := self._plain_spelling and _PLAIN_WORD.fullmatch(word)):
            return self.encode_whole(word)
        if plain_match[2]:
            return self._word_ids[plain_match[1]] + self._word_ids[plain_match[2]]
        tokens = self._model.tokenize(word.translate(self._plain_spelling))
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def _append(
        self, ids: bytearray, text: bytes, boundary: int, end: int, new_ids: bytes
    ) -> None:
        """Append the ids of ``text[boundary:end]`` to those of ``text[:boundary]``, fixing up the boundary tokens.

        A window around the boundary is re-encoded. It is widened until its outermost tokens exactly match the existing
        tokens on both sides, or until it covers the whole text.
        """
        if boundary in (0, end):
            ids += new_ids
            return
        radius = _INITIAL_SEARCH_WINDOW
        id_size = TOKEN_ID_DTYPE.itemsize
        while True:
            before = _LAST_WORD_END.match(text, 0, max(boundary - radius, 0))
            after = _WORD_END.search(text, boundary + radius, end)
            left, right = before.end() if before else 0, after.end() if after else end
            left_ids, right_ids, window_ids = (
                self.encode(part)
                for part in (
                    text[left:boundary],
                    text[boundary:right],
                    text[left:right],
                )
            )
            left_matches = left == 0 or (
                ids.endswith(left_ids) and window_ids[:id_size] == left_ids[:id_size]
            )
            right_matches = right == end or (
                new_ids.startswith(right_ids)
                and window_ids[-id_size:] == right_ids[-id_size:]
            )
            if left_matches and right_matches:
                ids[len(ids) - len(left_ids) :] = window_ids + new_ids[len(right_ids) :]
                return
            radius *= 2
