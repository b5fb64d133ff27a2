"""Find mentions of lexicon terms in texts and weight each mention by its surrounding context."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemill.llm.arrays import lengths_to_offsets, concat_ranges
from tidemill.llm.lexicon import NO_MATCH, STEM_WILDCARD, LexiconMatcher, allowed_edits
from tidemill.llm.words import Words

_QUOTATION_MARKS = re.compile("|".join('"“”„«»').encode())


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers for a mention's weight, which is 1 for an exact match with no quotes or cue words.

    A term is quoted if it lies between a pair of quotation marks on the same line, each at most ``quote_window`` words
    away. Cue words apply within ``window`` words: reporting cues indicate that the term is being discussed, and address
    cues that it is directed at the reader. Address cues are ignored for quoted terms.
    """

    window: int = 4
    quote_window: int = 25
    per_edit: float = 0.6
    quoted: float = 0.1
    reported: float = 0.3
    addressed: float = 1.5
    reporting_cues: tuple[str, ...] = (
        "said",
        "says",
        "wrote",
        "writes",
        "called",
        "quoted",
        "reported",
        "word",
        "term",
        "slur",
        "insult",
    )
    address_cues: tuple[str, ...] = ("you", "your", "yours", "yourself", "yourselves")


@dataclass(frozen=True)
class Lexicon:
    """Lowercase abusive ``terms``, and an allowlist of ``harmless`` words excluded from fuzzy matching."""

    terms: tuple[str, ...]
    harmless: tuple[str, ...] = ()


class Mentions(NamedTuple):
    """The word count of each text in a batch, and each mention's row index, spelling, edit distance and weight."""

    n_words: np.ndarray
    rows: np.ndarray
    spellings: pa.Array
    edits: np.ndarray
    weights: np.ndarray


class MentionFinder:
    def __init__(self, lexicon: Lexicon, context: ContextWeights):
        self._matcher = LexiconMatcher(lexicon.terms)
        whole_terms = [
            term for term in lexicon.terms if not term.endswith(STEM_WILDCARD)
        ]
        self._whole_matcher = LexiconMatcher(whole_terms)
        self._most_marks = max(map(allowed_edits, whole_terms), default=0)
        self._harmless = frozenset(lexicon.harmless)
        self._context = context

    def find(self, texts: pa.Array) -> Mentions:
        raw_words = Words.verbatim(pc.utf8_lower(texts))
        words = raw_words.without_punctuation()
        vocab_indices, vocabulary = words.vocabulary()
        distances = self._distances(self._matcher, vocabulary)[vocab_indices]
        spelling_indices = vocab_indices.copy()
        spellings = [vocabulary]
        is_matched = distances != NO_MATCH
        # Each punctuation mark inside a word costs one edit. A word that already matched cannot join another mention.
        for n_marks, (run_starts, joined) in enumerate(
            _iter_punctuation_joined_words(raw_words, words, self._most_marks), start=1
        ):
            joined_distances = self._distances(self._whole_matcher, joined)
            for run_index in np.flatnonzero(joined_distances != NO_MATCH):
                first = run_starts[run_index]
                if not is_matched[first : first + n_marks + 1].any():
                    is_matched[first : first + n_marks + 1] = True
                    distances[first], spelling_indices[first] = (
                        joined_distances[run_index],
                        sum(map(len, spellings)) + run_index,
                    )
            spellings.append(joined)
        positions = np.flatnonzero(distances != NO_MATCH)
        rows = words.rows[positions]
        edits = distances[positions]
        context = self._context

        def clip_to_text(shifts: np.ndarray) -> np.ndarray:
            return np.clip(
                positions[:, None] + shifts,
                words.offsets[rows, None],
                words.offsets[rows + 1, None] - 1,
            )

        window_positions = clip_to_text(np.arange(-context.window, context.window + 1))
        neighbours = vocabulary.take(vocab_indices[window_positions.ravel()])

        def has_cue(cues: tuple[str, ...]) -> np.ndarray:
            is_cue = pc.is_in(neighbours, pa.array(cues, neighbours.type)).to_numpy(
                zero_copy_only=False
            )
            return is_cue.reshape(window_positions.shape).any(axis=1)

        first, last = clip_to_text(
            np.array([-context.quote_window, context.quote_window])
        ).T
        quote_bounds = (
            np.where(
                first == words.offsets[rows],
                words.text_starts[rows],
                words.starts[first],
            ),
            np.where(
                last == words.offsets[rows + 1] - 1,
                words.text_starts[rows + 1],
                words.ends[last],
            ),
        )
        quoted = _is_quoted(raw_words, words.starts[positions], *quote_bounds)
        weights = context.per_edit**edits * np.where(
            has_cue(context.reporting_cues), context.reported, 1
        )
        weights *= np.where(
            quoted,
            context.quoted,
            np.where(has_cue(context.address_cues), context.addressed, 1),
        )
        return Mentions(
            words.counts,
            rows,
            pa.concat_arrays(spellings).take(spelling_indices[positions]),
            edits,
            weights,
        )

    def _distances(self, matcher: LexiconMatcher, spellings: pa.Array) -> np.ndarray:
        distances = matcher.distances(spellings)
        fuzzy_indices = np.flatnonzero(distances > 0)
        distances[
            fuzzy_indices[
                [
                    word in self._harmless
                    for word in spellings.take(fuzzy_indices).to_pylist()
                ]
            ]
        ] = NO_MATCH
        return distances


def _iter_punctuation_joined_words(
    raw_words: Words, words: Words, max_separators: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield first-word indices and spellings of the runs of ``words`` joined by 1, 2, ... punctuation separators."""
    raw_word_ids = np.searchsorted(raw_words.starts, words.starts, side="right")
    for n_separators in range(1, max_separators + 1):
        run_starts = np.flatnonzero(
            raw_word_ids[n_separators:] == raw_word_ids[:-n_separators]
        )
        lengths = words.ends[run_starts + n_separators] - words.starts[run_starts]
        run_bytes = np.frombuffer(raw_words.data, np.uint8)[
            concat_ranges(words.starts[run_starts], lengths)
        ]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths)),
            pa.py_buffer(run_bytes),
        ]
        yield run_starts, pa.Array.from_buffers(
            pa.large_string(), len(run_starts), buffers
        )


def _is_quoted(
    words: Words,
    positions: np.ndarray,
    window_starts: np.ndarray,
    window_ends: np.ndarray,
) -> np.ndarray:
    """Return whether each byte position follows an odd number of quotes on its line and is enclosed within its window."""
    quotes = np.array(
        [
            -1,
            *(match.start() for match in _QUOTATION_MARKS.finditer(words.data)),
            len(words.data),
        ]
    )
    line_breaks = np.union1d(
        np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n")),
        words.text_starts - 1,
    )
    next_break = np.searchsorted(line_breaks, positions)
    next_quote = np.searchsorted(quotes, positions)
    is_open = (
        next_quote - np.searchsorted(quotes, line_breaks[next_break - 1])
    ) % 2 == 1
    return (
        is_open
        & (quotes[next_quote - 1] >= window_starts)
        & (quotes[next_quote] < np.minimum(window_ends, line_breaks[next_break]))
    )
