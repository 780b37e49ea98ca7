"""Plan sequence layouts and their repeat counts from a histogram of piece lengths.

Implements the histogram packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Runtime and plan size scale with the window, not with the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np

from barloom.llm.optimize import nonnegative_least_squares

# Maximum number of length buckets in the least squares problem.
LENGTH_CLASSES = 256


class Layout(NamedTuple):
    """A packing pattern of ``(length, copies)`` pairs, shared by ``repeats`` sequences."""

    parts: tuple[tuple[int, int], ...]
    repeats: int

    @property
    def tokens(self) -> int:
        """The number of tokens per sequence, excluding padding."""
        return sum(length * copies for length, copies in self.parts)


class PieceSplit(NamedTuple):
    """A plan to split each of ``count`` equal-length pieces into parts of the given ``sizes``."""

    sizes: tuple[int, ...]
    count: int


def plan_layouts(
    histogram: dict[int, int], window: int, depth: int = 3
) -> list[Layout]:
    """Return layouts with exactly one slot for each piece in the length ``histogram``."""
    remaining = Counter(histogram)
    full_layouts = (
        [Layout(((window, 1),), remaining.pop(window))] if remaining[window] else []
    )
    return full_layouts + _best_fit(
        remaining, solve_layouts(remaining, window, depth), window
    )


def plan_splits(
    layouts: list[Layout], window: int, max_padding: float
) -> list[PieceSplit]:
    """Plan splits so that pieces from the least-filled sequences fit the gaps in the others.

    Returns no splits unless the sequence count must drop to meet ``max_padding``. Otherwise targets
    half that limit, because replanning will not find every slot the splits were intended for.
    """
    n_sequences = sum(layout.repeats for layout in layouts)
    min_sequences = sum(layout.tokens * layout.repeats for layout in layouts) / window
    if n_sequences <= ceil(min_sequences / (1 - max_padding)):
        return []
    n_excess = n_sequences - ceil(min_sequences / (1 - max_padding / 2))
    unplaced, gap_counts = Counter(), [0] * window
    for layout in sorted(layouts, key=lambda layout: layout.tokens):
        n_removed = min(n_excess, layout.repeats)
        n_excess -= n_removed
        gap_counts[window - layout.tokens] += layout.repeats - n_removed
        for length, copies in layout.parts:
            unplaced[length] += copies * n_removed
    return list(_fill_gaps(+unplaced, gap_counts))


def integer_partitions(
    total: int, n_terms: int, max_term: int
) -> Iterator[tuple[int, ...]]:
    """Yield all partitions of ``total`` into ``n_terms`` descending terms in [0, ``max_term``]."""
    if n_terms == 0:
        yield ()
        return
    for first in range(-(-total // n_terms), min(total, max_term) + 1):
        for rest in integer_partitions(total - first, n_terms - 1, first):
            yield first, *rest


def solve_layouts(remaining: Counter, window: int, depth: int) -> list[Layout]:
    """Solve for the repeat counts of the length combinations that fill a window.

    Assigned pieces are subtracted from ``remaining`` in place.
    """
    bucket_width = -(-window // LENGTH_CLASSES)
    n_buckets = window // bucket_width
    buckets = [
        range(size * bucket_width, (size - 1) * bucket_width, -1)
        for size in range(1, n_buckets + 1)
    ]
    target = np.array(
        [sum(remaining[length] for length in lengths) for lengths in buckets]
    )
    combinations = np.array(list(integer_partitions(n_buckets, depth, n_buckets)))
    repeats = np.rint(nonnegative_least_squares(combinations, target)).astype(np.int64)
    layouts = []
    for index in np.flatnonzero(repeats):
        slots = [buckets[size - 1] for size in combinations[index] if size]
        layouts.extend(_take_pieces(remaining, slots, int(repeats[index])))
    return layouts


def _take_pieces(
    remaining: Counter, slots: list[range], repeats_needed: int
) -> Iterator[Layout]:
    """Yield layouts that fill each slot from its length bucket, stopping early if one runs out."""
    while repeats_needed:
        selected: Counter = Counter()
        for lengths in slots:
            length = next(
                (length for length in lengths if remaining[length] > selected[length]),
                None,
            )
            if length is None:
                return
            selected[length] += 1
        repeats = min(
            repeats_needed,
            *(remaining[length] // copies for length, copies in selected.items()),
        )
        remaining.subtract(
            {length: copies * repeats for length, copies in selected.items()}
        )
        repeats_needed -= repeats
        yield Layout(tuple(selected.items()), repeats)


def _best_fit(remaining: Counter, layouts: list[Layout], window: int) -> list[Layout]:
    """Place the remaining pieces using best-fit decreasing bin packing."""
    by_free_space = sorted((window - layout.tokens, layout) for layout in layouts)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            index = bisect_left(by_free_space, (length,))
            free_space, layout = (
                by_free_space.pop(index)
                if index < len(by_free_space)
                else (window, Layout((), count))
            )
            copies = min(free_space // length, count)
            n_filled = min(layout.repeats, count // copies)
            extended = Layout((*layout.parts, (length, copies)), n_filled)
            insort(by_free_space, (free_space - length * copies, extended))
            if layout.parts and layout.repeats > n_filled:
                insort(
                    by_free_space,
                    (free_space, Layout(layout.parts, layout.repeats - n_filled)),
                )
            count -= n_filled * copies
    return [layout for _, layout in by_free_space]


def _fill_gaps(unplaced: Counter, gap_counts: list[int]) -> Iterator[PieceSplit]:
    """Greedily fit the longest remainder into the widest gap, yielding the splits required.

    ``gap_counts`` is indexed by gap size.
    """
    remainders = sorted((length, (), count) for length, count in unplaced.items())
    gap_size = len(gap_counts) - 1
    while remainders:
        remainder, sizes, count = remainders.pop()
        while not gap_counts[gap_size]:
            gap_size -= 1
        n_placed = min(count, gap_counts[gap_size])
        size = min(remainder, gap_size)
        gap_counts[gap_size] -= n_placed
        gap_counts[gap_size - size] += n_placed
        if count > n_placed:
            remainders.append((remainder, sizes, count - n_placed))
        if remainder > size:
            insort(remainders, (remainder - size, (*sizes, size), n_placed))
        elif sizes:
            yield PieceSplit((*sizes, size), n_placed)
