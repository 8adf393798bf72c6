"""A generalized suffix automaton over word sequences, used to find their n-grams in a stream of words.

See Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987). Every substring of
an indexed sequence maps to one state. A state's suffix link points to the state of its longest suffix that also
occurs elsewhere, and is followed when the next word in the stream does not extend the match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton over sequences of word IDs, with at most two states per input word."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.arcs: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = self._extend(state, word)

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and length of the longest indexed substring that ends at that word."""
        arcs = self.arcs
        link = self.link
        longest = self.longest
        state = length = ROOT
        for word in words:
            while state and word not in arcs[state]:
                state = link[state]
                length = longest[state]
            state = arcs[state].get(word, ROOT)
            length = length + 1 if state else 0
            yield state, length

    def _add_state(self, longest: int, link: int, arcs: dict[int, int]) -> int:
        self.longest.append(longest)
        self.link.append(link)
        self.arcs.append(arcs)
        return len(self.arcs) - 1

    def _extend(self, state: int, word: int) -> int:
        if word in self.arcs[state]:
            return self._exact_target(state, word)
        new_state = self._add_state(self.longest[state] + 1, ROOT, {})
        while state >= 0 and word not in self.arcs[state]:
            self.arcs[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
        target = self.arcs[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.link[target], dict(self.arcs[target])
        )
        self.link[target] = clone
        while state >= 0 and self.arcs[state].get(word) == target:
            self.arcs[state][word] = clone
            state = self.link[state]
        return clone


class WindowMatcher:
    """Matches every `window`-word n-gram of the indexed sequences. Shorter sequences are matched in full."""

    def __init__(self, sequences: Sequence[Sequence[int]], window: int):
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._window = window
        states_by_length = sorted(
            range(1, len(automaton.link)), key=automaton.longest.__getitem__
        )

        # Map each state to the state of its last `window` words.
        self._tail = [ROOT] * len(automaton.link)
        for state in states_by_length:
            link = automaton.link[state]
            self._tail[state] = (
                self._tail[link] if automaton.longest[link] >= window else state
            )

        # Inverted index from each window's state to the IDs of the sequences that contain the window.
        self.holders: dict[int, set[int]] = {}
        for sequence_id, sequence in enumerate(sequences):
            for state, length in automaton.matches(sequence):
                if length >= min(window, len(sequence)):
                    self.holders.setdefault(self._tail[state], set()).add(sequence_id)

        # Map each state to the nearest state on its suffix link path (itself included) that completes a short sequence.
        self._short = [ROOT] * len(automaton.link)
        for state in states_by_length:
            is_short = state in self.holders and automaton.longest[state] < window
            self._short[state] = (
                state if is_short else self._short[automaton.link[state]]
            )

    def occurrences(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (exclusive end, match length, key in `holders`) for each occurrence of a window.

        For a full window, the length is that of the longest match, which may extend back over earlier windows.
        """
        link = self._automaton.link
        longest = self._automaton.longest
        window = self._window
        short_states = self._short
        for end, (state, length) in enumerate(self._automaton.matches(words), 1):
            if length >= window:
                yield end, length, self._tail[state]
            short_state = short_states[state]
            while short_state:
                if longest[short_state] <= length:
                    yield end, longest[short_state], short_state
                short_state = short_states[link[short_state]]
