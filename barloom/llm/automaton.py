"""A generalised suffix automaton (Blumer et al., 1985) over sequences of word IDs."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from barloom.llm.arrays import enumerate_segments, split_ranges, find_runs

# Long inputs are split into chunks (lanes) so that each vectorised step advances many at once.
_LANE_WORDS = 256


class SuffixAutomaton:
    """Recognises every substring of the items in ``words``, which are delimited by ``bounds``.

    A state represents a string of ``longest[state]`` words and some of its suffixes. Its suffix
    link points to the state of the next shorter suffixes. Word IDs are contiguous and start at 0.
    """

    def __init__(self, words: np.ndarray, bounds: np.ndarray) -> None:
        builder = _AutomatonBuilder()
        for item in np.split(words, bounds[1:-1]):
            state = 0
            for word in item.tolist():
                state = builder.extend(state, word)
        transitions = (
            (state << 32 | word, target)
            for state, outgoing in enumerate(builder.moves)
            for word, target in sorted(outgoing.items())
        )
        self.keys, self.targets = np.fromiter(transitions, (np.int64, 2)).T.copy()
        self.links = np.array(builder.links, np.int32)
        self.longest = np.array(builder.longest, np.int32)

    def longest_matches(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        max_exact_length: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each position in the ranges.

        The ranges must contain only in-vocabulary words. A match longer than ``max_exact_length``
        may be reported as one of its suffixes of at least that length.
        """
        states = np.zeros(len(words), np.int64)
        lengths = np.zeros(len(words), np.int64)
        range_ids, start, end = split_ranges(
            starts, ends, max(_LANE_WORDS, max_exact_length)
        )
        pos = np.maximum(start - max_exact_length, starts[range_ids])
        state, length = np.zeros_like(pos), np.zeros_like(pos)
        while len(pos):
            keys = state << 32 | words[pos]
            transition_idx = np.searchsorted(self.keys, keys).clip(
                max=len(self.keys) - 1
            )
            found = self.keys[transition_idx] == keys
            state = np.where(found, self.targets[transition_idx], self.links[state])
            length = np.where(found, length + 1, self.longest[state])
            in_chunk = pos >= start
            states[pos[in_chunk]], lengths[pos[in_chunk]] = (
                state[in_chunk],
                length[in_chunk],
            )
            pos += found
            active = np.flatnonzero(pos < end)
            pos, start, end, state, length = (
                x[active] for x in (pos, start, end, state, length)
            )
        return states, lengths


class WindowMatcher:
    """Finds n-grams of ``sizes[item]`` words that an input shares with an item.

    Each n-gram (window) is identified by a state and a length. ``items[window]`` lists the items
    that contain it. Windows that are suffixes of one another are linked from longest to shortest.
    """

    def __init__(
        self, words: np.ndarray, bounds: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.automaton = SuffixAutomaton(words, bounds)
        windows = self._windows(words, bounds, sizes)
        self.items = [sorted(items) for _, items in windows]
        self.sizes = np.array([size for (_, size), _ in windows])
        self.shorter, self.longest_window = self._chain(
            [state for (state, _), _ in windows]
        )

    def find(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of match end positions and window IDs. Word ID -1 is out of vocabulary."""
        starts, ends = find_runs(words >= 0, bounds)
        long_enough = ends - starts >= self.sizes.min()
        states, lengths = self.automaton.longest_matches(
            words, starts[long_enough], ends[long_enough], self.sizes.max()
        )
        pos = np.arange(len(words))
        window = self.longest_window[states]
        while (has_window := window >= 0).any():
            pos, window = pos[has_window], window[has_window]
            matched = lengths[pos] >= self.sizes[window]
            yield pos[matched], window[matched]
            window = self.shorter[window]

    def _windows(
        self, words: np.ndarray, bounds: np.ndarray, sizes: np.ndarray
    ) -> list:
        links = self.automaton.links
        longest = self.automaton.longest
        states, _ = self.automaton.longest_matches(
            words, bounds[:-1], bounds[1:], sizes.max()
        )
        items, positions = enumerate_segments(np.diff(bounds))
        has_full_window = positions + 1 >= sizes[items]
        states = states[has_full_window]
        items = items[has_full_window]
        while (too_long := longest[links[states]] >= sizes[items]).any():
            states[too_long] = links[states[too_long]]
        windows = defaultdict(set)
        for state, size, item in zip(
            states.tolist(), sizes[items].tolist(), items.tolist()
        ):
            windows[state, size].add(item)
        return sorted(windows.items())

    def _chain(self, window_states: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        windows_by_state = defaultdict(list)
        for window, state in enumerate(window_states):
            windows_by_state[state].append(window)
        links = self.automaton.links.tolist()
        shorter = [-1] * len(window_states)
        longest = [-1] * len(links)
        for state in np.argsort(self.automaton.longest)[1:].tolist():
            longest[state] = longest[links[state]]
            for window in windows_by_state.get(state, ()):
                shorter[window], longest[state] = longest[state], window
        return np.array(shorter, np.int32), np.array(longest, np.int32)


class _AutomatonBuilder:
    """Builds a suffix automaton online, one word at a time."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.longest = [-1], [0]

    def extend(self, last: int, word: int) -> int:
        """Append ``word`` to the longest string of state ``last`` and return the result's state."""
        if word in self.moves[last]:
            return self._exact_target(last, word)
        new_state = self._add({}, 0, self.longest[last] + 1)
        state = last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the target state for ``word``, cloning it if it also represents longer strings."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.longest[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
