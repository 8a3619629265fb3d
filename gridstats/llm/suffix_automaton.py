"""A generalised suffix automaton (Blumer et al. 1987) over the words of benchmark items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from gridstats.llm.ragged import LETTERS_AND_DIGITS, Ragged, Words, mix64

ROOT = 0
PAIR_FILTER_BITS = 22

Span = tuple[int, int]


def tokenize_normalised(texts: Ragged) -> Words:
    """Tokenize texts into runs of digits, lowercased ASCII letters and non-ASCII characters."""
    return texts.lower().words(LETTERS_AND_DIGITS)


def _hash_bigrams(tokens: np.ndarray) -> np.ndarray:
    bigrams = (tokens[:-1] << 32 ^ tokens[1:]).view(np.uint64)
    return (mix64(bigrams) >> np.uint64(64 - PAIR_FILTER_BITS)).view(np.int64)


class SuffixAutomaton:
    """Indexes all word n-grams of the benchmark items and finds their windows in other texts.

    A window is `window` consecutive words of an item, or the entire item if it is shorter.
    """

    def __init__(self, item_ids: Sequence[str | None], texts: Ragged, window: int):
        self.window = window
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.depths = [-1], [0]
        words = tokenize_normalised(texts)
        self.vocabulary, tokens = words.spelling.distinct()
        items = [item.tolist() for item in np.split(tokens, words.offsets[1:-1])]
        for item in items:
            state = ROOT
            for token in item:
                state = self._extend(state, token)
        self._mark_windows(item_ids, items)

        # Prefilters: the bigrams a match can contain, and the shortest window containing each word.
        self.pair_filter = np.zeros(1 << PAIR_FILTER_BITS, bool)
        self.pair_filter[_hash_bigrams(tokens)] = True
        self.shortest_window = np.full(len(self.vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(
            self.shortest_window,
            tokens,
            np.minimum(words.counts, window)[words.owners()],
        )

    def _add_state(
        self, depth: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.depths.append(depth)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.depths) - 1

    def _solid_target(self, state: int, token: int) -> int:
        """Return the transition's target state, cloned if needed to be exactly one word deeper."""
        target = self.moves[state][token]
        if self.depths[target] == self.depths[state] + 1:
            return target
        clone = self._add_state(
            self.depths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= ROOT and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._solid_target(state, token)
        new_state = self._add_state(self.depths[state] + 1, ROOT, {})
        while state >= ROOT and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= ROOT:
            self.links[new_state] = self._solid_target(state, token)
        return new_state

    def _mark_windows(
        self, item_ids: Sequence[str | None], items: list[list[int]]
    ) -> None:
        """Record the windows each state represents as a mapping from length to item ids."""
        states_by_depth = sorted(
            range(1, len(self.depths)), key=self.depths.__getitem__
        )
        window_states = list(range(len(self.depths)))
        for state in states_by_depth:
            if self.depths[self.links[state]] >= self.window:
                window_states[state] = window_states[self.links[state]]
        windows = defaultdict(dict)
        for item_id, item in zip(item_ids, items):
            length, state = min(len(item), self.window), ROOT
            for prefix_length, token in enumerate(item, 1):
                state = self.moves[state][token]
                if prefix_length >= length:
                    windows[window_states[state]].setdefault(length, []).append(item_id)
        self.windows = dict(windows)
        self.nearest_marked = [ROOT] * len(self.depths)
        for state in states_by_depth:
            marked_ancestor = self.nearest_marked[self.links[state]]
            self.nearest_marked[state] = state if state in windows else marked_ancestor

    def longest_matches(self, tokens: Sequence[int]) -> Iterator[tuple[int, int]]:
        """After each token, yield the state and length of the longest suffix found in any item."""
        transitions = self.moves
        suffix_links = self.links
        depths = self.depths
        state = length = 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = depths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def _runs(self, tokens: np.ndarray, offsets: np.ndarray) -> Iterator[Span]:
        """Return candidate spans that could contain a window. No match crosses a span boundary."""
        is_start = np.ones(len(tokens) + 1, bool)
        is_start[1:-1] = (
            ~self.pair_filter[_hash_bigrams(tokens)]
            | (tokens[:-1] < 0)
            | (tokens[1:] < 0)
        )
        is_start[offsets] = True
        bounds = np.flatnonzero(is_start)
        min_lengths = np.minimum.reduceat(self.shortest_window[tokens], bounds[:-1])
        candidates = np.flatnonzero(np.diff(bounds) >= min_lengths)
        return zip(bounds[candidates].tolist(), bounds[candidates + 1].tolist())

    def find(self, words: Words) -> Iterator[tuple[int, list[Span], set[str]]]:
        """Yield the text index, matched word spans and item ids for each candidate with a match."""
        tokens = words.spelling.positions_in(self.vocabulary)
        for start, stop in self._runs(tokens, words.offsets):
            row = int(np.searchsorted(words.offsets, start, "right")) - 1
            spans, hits = [], set()
            matches = self.longest_matches(tokens[start:stop].tolist())
            for end, (state, match_len) in enumerate(
                matches, start - int(words.offsets[row]) + 1
            ):
                while (state := self.nearest_marked[state]) != ROOT:
                    for length in self.windows[state]:
                        if length <= match_len:
                            spans.append((end - length, end))
                            hits.add((state, length))
                    state = self.links[state]
            if spans:
                item_ids = {
                    item
                    for state, length in hits
                    for item in self.windows[state][length]
                }
                yield row, spans, item_ids - {None}
