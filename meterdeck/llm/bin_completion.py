"""Bin packing for one group of items using bin completion (Korf, 2002), a branch-and-bound search.

Each node fills the bin containing the largest remaining item and branches on its undominated completions,
fullest first. A branch is pruned once its accumulated waste rules out a packing with fewer bins than the
incumbent, which is initially the best-fit-decreasing packing and later a partial solution finished with that heuristic.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

_STEPS_PER_BAND = 1000
_MIN_STEPS = 50_000


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Pack items in decreasing size order, placing each in the bin where it leaves the least free space."""
    bins, open_bins = [], []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def pack_by_bin_completion(
    sizes: Sequence[int], capacity: int, steps_per_item: int = 50
) -> list[list[int]]:
    """Pack positive `sizes` into bins. The bin count is optimal unless the search exhausts its step budget.

    The budget only limits search effort. Every item is packed, and never into more bins than with
    `best_fit_decreasing`.
    """
    return _BinCompletionSearch(
        sizes, capacity, _MIN_STEPS + steps_per_item * len(sizes)
    ).run()


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps = max_steps
        self.band_steps = 0
        # Track unpacked items as a count per size, a bitset of the sizes present, and their total size.
        self.counts = Counter()
        self.present = 0
        self.volume = 0
        self._move(sizes, 1)
        self.best = best_fit_decreasing(sizes, capacity)

    def run(self) -> list[list[int]]:
        lower_bound = -(-self.volume // self.capacity)
        bins = []
        branches = [self._fillings(0)]
        max_depth = 0
        while branches and len(self.best) > lower_bound:
            completion = next(branches[-1], None)
            if completion:
                self._move(completion, -1)
                bins.append(completion)
                branches.append(self._fillings(len(bins)))
                continue
            if len(bins) > max_depth or self.volume == 0:
                max_depth = len(bins)
                self.steps -= self.counts.total()
                self.best = min(
                    self.best,
                    bins + best_fit_decreasing(self.counts.elements(), self.capacity),
                    key=len,
                )
            branches.pop()
            if bins:
                self._move(bins.pop(), 1)
        return self.best

    def _move(self, sizes: Iterable[int], delta: int) -> None:
        for size in sizes:
            prev_count = self.counts[size]
            self.counts[size] = prev_count + delta
            self.volume += size * delta
            if prev_count == 0 or prev_count + delta == 0:
                self.present ^= 1 << size

    def _largest(self, max_size: int) -> int:
        """Return the largest unpacked size up to `max_size`, or 0 if there is none."""
        return max((self.present & ((2 << max_size) - 1)).bit_length() - 1, 0)

    def _fillings(self, n_filled: int) -> Iterator[list[int]]:
        """Yield undominated completions for the largest item that can beat the incumbent, by increasing waste band."""

        def allowed_waste() -> int:
            return (len(self.best) - 1 - n_filled) * self.capacity - self.volume

        largest = self._largest(self.capacity)
        free_space = self.capacity - largest
        min_waste = max_waste = max(self.capacity - self.volume, 0)
        while (
            largest and min_waste <= min(allowed_waste(), free_space) and self.steps > 0
        ):
            self.band_steps = _STEPS_PER_BAND
            for subset in self._subsets(
                free_space, largest, min(max_waste, allowed_waste()), largest
            ):
                waste = free_space - sum(subset)
                if min_waste <= waste <= allowed_waste() and not self._is_dominated(
                    largest, subset, waste
                ):
                    yield [largest, *subset]
                    self.band_steps = _STEPS_PER_BAND
            min_waste = max_waste + 1
            max_waste = 4 * max_waste + 3

    def _subsets(
        self, free_space: int, max_size: int, max_waste: int, largest: int
    ) -> Iterator[list[int]]:
        """Yield subsets of items up to `max_size` that leave at most `max_waste` of `free_space` unused.

        One item of size `largest` is already in the bin and is excluded.
        """
        smallest = (self.present & -self.present).bit_length() - 1
        size = self._largest(min(free_space, max_size))
        while (
            size
            and (free_space // smallest) * size >= free_space - max_waste
            and min(self.steps, self.band_steps) > 0
        ):
            for copies in range(
                min(self.counts[size] - (size == largest), free_space // size), 0, -1
            ):
                self.steps -= 1
                self.band_steps -= 1
                for rest in self._subsets(
                    free_space - copies * size, size - 1, max_waste, largest
                ):
                    yield [size] * copies + rest
            size = self._largest(size - 1)
        if free_space <= max_waste:
            yield []

    def _is_dominated(self, largest: int, subset: list[int], waste: int) -> bool:
        """Check whether an excluded item could be added to the bin, replace a smaller item, or replace several."""
        excluded_sizes = self.present
        for size, copies in Counter([largest, *subset]).items():
            if self.counts[size] == copies:
                excluded_sizes ^= 1 << size
        subset_sums, dominating_sizes = 0, 1
        for size in subset:
            dominating_sizes |= subset_sums << size
            subset_sums |= (subset_sums | 1) << size
            if waste and excluded_sizes >> (size + 1) & ((1 << waste) - 1):
                return True
        total_shift = 0
        while total_shift < waste:
            shift = min(total_shift + 1, waste - total_shift)
            dominating_sizes |= dominating_sizes << shift
            total_shift += shift
        return bool(excluded_sizes & dominating_sizes)
