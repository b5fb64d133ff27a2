"""Fuzzy matching of lexicon terms and their misspellings.

The Levenshtein automata of all terms share the lexicon's trie. A state of the product automaton is the set of trie
nodes reachable from the characters read so far, each with its minimum edit distance. A word is therefore matched
against the whole lexicon in a single pass, and most words are rejected after three or four characters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable

import numpy as np
import pyarrow as pa

from tidemill.llm.automata import END_SYMBOL, START_STATE, Transducer
from tidemill.llm.words import to_code_points

# A term with this suffix is a stem: any word that starts with the stem matches at edit distance 1.
STEM_WILDCARD = "*"
NO_MATCH = -1

# Minimum term lengths for allowing one and two edits, respectively.
_FUZZY_LENGTH_THRESHOLDS = 5, 9

MatchState = tuple[tuple[str, int], ...]
_DEAD_STATE: MatchState = ()


def allowed_edits(term: str) -> int:
    return sum(len(term) >= length for length in _FUZZY_LENGTH_THRESHOLDS)


class LexiconMatcher:
    """Matches words against terms. Edits are allowed at any position, including the first character."""

    def __init__(self, terms: Collection[str]):
        self._stems = {
            term.removesuffix(STEM_WILDCARD)
            for term in terms
            if term.endswith(STEM_WILDCARD)
        }
        self._words = {
            term: allowed_edits(term)
            for term in terms
            if not term.endswith(STEM_WILDCARD)
        }
        # A trie node is identified by its prefix. Its budget is the maximum edits allowed by any term in its subtree.
        self._children: dict[str, set[str]] = defaultdict(set)
        self._budgets: dict[str, int] = defaultdict(int)
        for term, max_edits in [
            *self._words.items(),
            *((stem, 0) for stem in self._stems),
        ]:
            for length in range(1, len(term) + 1):
                node = term[:length]
                self._children[node[:-1]].add(node)
                self._budgets[node] = max(self._budgets[node], max_edits)
        self._budgets[""] = max(self._words.values(), default=0)
        self._automaton = Transducer(self._reach([("", 0)]), self._follow)

    def distances(self, words: pa.Array) -> np.ndarray:
        """Return each word's edit distance to the nearest term that allows that many edits, or ``NO_MATCH``."""
        self._automaton.bound_memory()
        symbols, offsets = to_code_points(words)
        symbols = np.insert(symbols, offsets[1:], END_SYMBOL)
        distances = np.full(len(words), NO_MATCH)
        dead_state = self._automaton.number(_DEAD_STATE)
        active = np.arange(len(words))
        positions = offsets[:-1] + active
        states = np.full(len(words), START_STATE)
        while len(active):
            states, distances[active] = self._automaton.step(states, symbols[positions])
            live_idx = np.flatnonzero(states != dead_state)
            active = active[live_idx]
            positions = positions[live_idx] + 1
            states = states[live_idx]
        return distances

    def _follow(self, state: MatchState, symbol: int) -> tuple[MatchState, int]:
        if symbol == END_SYMBOL:
            return _DEAD_STATE, min(
                (edits for node, edits in state if edits <= self._words.get(node, -1)),
                default=NO_MATCH,
            )
        transitions = [(node, edits + 1) for node, edits in state]
        for node, edits in state:
            transitions += [
                (child, edits + (child[-1] != chr(symbol)))
                for child in self._children[node]
            ]
        next_state = self._reach(transitions)
        if any(edits == 0 and node in self._stems for node, edits in next_state):
            return _DEAD_STATE, 1
        return next_state, NO_MATCH

    def _reach(self, transitions: Iterable[tuple[str, int]]) -> MatchState:
        """Return the epsilon closure: the target nodes plus those reachable by deletions, within the edit budgets."""
        min_edits: dict[str, int] = {}

        def visit(node: str, edits: int) -> None:
            if edits <= self._budgets[node] and edits < min_edits.get(node, edits + 1):
                min_edits[node] = edits
                for child in self._children[node]:
                    visit(child, edits + 1)

        for transition in transitions:
            visit(*transition)
        return tuple(sorted(min_edits.items()))
