"""Compile a SentencePiece BPE model into a deterministic transducer that counts tokens.

A sequence of pieces is a valid encoding if and only if every adjacent pair is the encoding of its own text (Berglund
et al. 2024). The encoding of a text is therefore that of a shorter prefix, followed by the unique piece that ends the
text and may follow that prefix's last piece. Each state tracks the partially matched candidates for that final piece,
and each transition outputs the change in token count, which can be zero or negative.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import sentencepiece

from tidemill.llm.automata import END_SYMBOL

_SPACE_MARKER = "▁"
_INFINITE_RANK = 2**30
_MAX_CACHE_SIZE = 100_000


class MergeStage(NamedTuple):
    """An interval of a piece's merge sequence during which ``symbol`` is its leftmost or rightmost symbol.

    Merges are applied in rank order. ``since`` and ``until`` are the highest ranks applied at the start of the stage
    and after its end; ``next_rank`` is the rank of the merge that ends it.
    """

    symbol: int
    since: int
    until: int
    next_rank: int


# The prefix matched so far; a bitmask of the pieces with that prefix that are valid at this position; and the token
# count before the piece minus the current token count.
PartialPiece = tuple[str, int, int]
# The last piece (None after a byte-fallback character) and the partial matches. The initial state is None.
State = tuple[int | None, tuple[PartialPiece, ...]] | None


class PieceAutomaton:
    """State transitions for a vocabulary, built from each piece's merge rank. Piece ids follow sorted order."""

    def __init__(self, ranks: Mapping[str, int], leading_space: bool):
        self._leading_space = leading_space
        self._pieces = sorted(ranks)
        self._numbers = {piece: piece_id for piece_id, piece in enumerate(self._pieces)}
        self._ranks = dict(ranks)
        self._spans: dict[str, tuple[int, int]] = {}
        self._right_stages: dict[int, list[MergeStage]] = {}
        self._reachable: dict[str, int] = defaultdict(int)
        self._blocked: dict[tuple[MergeStage, str], int] = {}

        left_stages = defaultdict(list)
        for piece_id, piece in enumerate(self._pieces):
            for length in range(1, len(piece) + 1):
                self._spans[piece[:length]] = (
                    self._spans.get(piece[:length], (piece_id,))[0],
                    piece_id + 1,
                )
            if history := self._merge_history(piece):
                bit = piece_id - self._spans[piece[0]][0]
                self._reachable[piece[0]] |= 1 << bit
                self._right_stages[piece_id] = self._stages(history, side=-1)
                left_stages[piece[0]] += [
                    (bit, *stage) for stage in self._stages(history, side=0)
                ]
        self._left_stages = {
            char: np.array(rows, np.int32).T.copy()
            for char, rows in left_stages.items()
        }

    @classmethod
    def from_model(cls, model: bytes) -> PieceAutomaton:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        special_checks = processor.is_control, processor.is_unknown, processor.is_byte
        ids = [
            token_id
            for token_id in range(len(processor))
            if not any(check(token_id) for check in special_checks)
        ]
        _, ranks = np.unique(-np.array(processor.get_score(ids)), return_inverse=True)
        piece_ranks = dict(zip(processor.id_to_piece(ids), ranks.tolist(), strict=True))
        return cls(
            piece_ranks,
            leading_space=processor.normalize("a").startswith(_SPACE_MARKER),
        )

    def follow(self, state: State, symbol: int) -> tuple[State, int]:
        """Consume one character and return the next state and the change in token count."""
        if symbol == END_SYMBOL:
            return None, 0
        leading_tokens = 0
        if state is None:
            state, leading_tokens = (
                self._read((None, ()), _SPACE_MARKER)
                if self._leading_space
                else ((None, ()), 0)
            )
        state, token_delta = self._read(state, chr(symbol).replace(" ", _SPACE_MARKER))
        return state, leading_tokens + token_delta

    def _read(self, state: State, char: str) -> tuple[State, int]:
        if char not in self._numbers:
            return (None, ()), len(char.encode())
        last_piece_id, partials = state
        extended = [(char, self._followers(last_piece_id, char), 0)]
        for prefix, candidate_mask, offset in partials:
            if span := self._spans.get(prefix + char):
                narrowed_mask = candidate_mask >> (span[0] - self._spans[prefix][0]) & (
                    (1 << (span[1] - span[0])) - 1
                )
                extended.append((prefix + char, narrowed_mask, offset))

        # A piece sorts before every other piece that it is a prefix of, so it has the lowest bit.
        ((piece, token_delta),) = [
            (text, offset + 1)
            for text, mask, offset in extended
            if mask & 1 and text in self._numbers
        ]
        next_partials = tuple(
            (text, mask, offset - token_delta)
            for text, mask, offset in extended
            if mask > (text == piece)
        )
        return (self._numbers[piece], next_partials), token_delta

    def _followers(self, piece_id: int | None, char: str) -> int:
        """Return a bitmask of the pieces starting with ``char`` that may follow ``piece_id``."""
        allowed = self._reachable[char]
        for stage in self._right_stages.get(piece_id, ()):
            if self._pieces[stage.symbol] + char in self._spans:
                if (stage, char) not in self._blocked:
                    if len(self._blocked) >= _MAX_CACHE_SIZE:
                        self._blocked.clear()
                    self._blocked[stage, char] = self._merging_with(stage, char)
                allowed &= ~self._blocked[stage, char]
        return allowed

    def _merging_with(self, left: MergeStage, char: str) -> int:
        """Return a bitmask of pieces whose leftmost symbol merges with ``left`` before either side's own next merge."""
        start, end = self._spans[char]
        left_piece = self._pieces[left.symbol]
        merge_ranks = np.full(end - start, _INFINITE_RANK, np.int32)
        for merged_piece in self._pieces[slice(*self._spans[left_piece + char])]:
            if (
                right_id := self._numbers.get(merged_piece[len(left_piece) :])
            ) is not None:
                merge_ranks[right_id - start] = self._ranks[merged_piece]

        bit, symbol, since, until, next_rank = self._left_stages[char]
        rank = merge_ranks[symbol - start]
        # When ranks tie, the leftmost merge is applied first.
        would_merge = (
            (rank < left.next_rank)
            & (rank <= next_rank)
            & (left.since <= until)
            & (since < left.until)
        )
        blocked = np.zeros(end - start, bool)
        blocked[bit[would_merge]] = True
        return int.from_bytes(
            np.packbits(blocked, bitorder="little").tobytes(), "little"
        )

    def _merge_history(self, piece: str) -> list[tuple[list[str], int]]:
        """Return the symbols before each merge and its rank, ending with the piece; empty if it is unreachable."""
        symbols, history = list(piece), []
        while len(symbols) > 1:
            ranks = [
                self._ranks.get(left + right, _INFINITE_RANK)
                for left, right in pairwise(symbols)
            ]
            if (rank := min(ranks)) == _INFINITE_RANK:
                return []
            history.append((symbols, rank))
            index = ranks.index(rank)
            symbols = [
                *symbols[:index],
                symbols[index] + symbols[index + 1],
                *symbols[index + 2 :],
            ]
        return [*history, (symbols, _INFINITE_RANK)]

    def _stages(
        self, history: list[tuple[list[str], int]], side: int
    ) -> list[MergeStage]:
        stages: list[MergeStage] = []
        for symbols, rank in history:
            symbol = self._numbers[symbols[side]]
            max_rank = stages[-1].until if stages else -1
            extends_stage = stages and stages[-1].symbol == symbol and rank >= max_rank
            stages.append(
                MergeStage(
                    symbol,
                    stages.pop().since if extends_stage else max_rank,
                    max(rank, max_rank),
                    rank,
                )
            )
        return stages
