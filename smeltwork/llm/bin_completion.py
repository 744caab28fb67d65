"""Bin completion for one shard of items, based on Korf, "A new algorithm for optimal bin packing" (2002).

The branch-and-bound search fills one bin at a time, starting with the largest remaining item. It tries only undominated
completions, fullest first, and prunes branches that waste too much capacity to use fewer bins than the incumbent.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator

Bin = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    residuals: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        pos = bisect_left(residuals, (length, 0))
        residual, bin_idx = (
            residuals.pop(pos) if pos < len(residuals) else (capacity, len(bins))
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(length)
        insort(residuals, (residual - length, bin_idx))
    return [tuple(contents) for contents in bins]


def bin_count_lower_bound(lengths: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the number of bins needed.

    The residual capacity left by items larger than half a bin counts as waste unless smaller items can fill it.
    """
    counts = Counter(lengths)
    waste = carryover = 0
    for residual in range(1, (capacity + 1) // 2):
        carryover += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(0, -carryover)
        carryover = max(0, carryover)
    return -(
        -(sum(length * count for length, count in counts.items()) + waste) // capacity
    )


class _BinCompletionSearch:
    """Search state: the unpacked items and the remaining step budget."""

    def __init__(self, lengths: list[int], capacity: int, max_steps: int) -> None:
        self.counts = Counter(lengths)
        self.capacity = capacity
        self.steps = max_steps
        self.present = sorted(self.counts)

    def take(self, length: int, count: int = 1) -> None:
        """Remove `count` unpacked items of the given length. A negative count restores them."""
        if not self.counts[length]:
            insort(self.present, length)
        self.counts[length] -= count
        if not self.counts[length]:
            del self.present[bisect_left(self.present, length)]

    def between(self, min_length: int, max_length: int) -> list[int]:
        return self.present[
            bisect_left(self.present, min_length) : bisect_right(
                self.present, max_length
            )
        ]

    def fillings(self, total: int, n_items: int, max_length: int) -> Iterator[Bin]:
        """Yield combinations of `n_items` items that sum to `total`, most balanced first.

        The items of a yielded combination stay removed from the unpacked items until the generator resumes.
        """
        if not n_items or not self.present:
            yield from [()] * (total == n_items == 0)
            return
        for length in self.between(
            -(-total // n_items),
            min(max_length, total - (n_items - 1) * self.present[0]),
        ):
            for count in range(
                min(self.counts[length], n_items, total // length), 0, -1
            ):
                self.steps -= 1
                if self.steps < 0:
                    return
                if total - count * length > (n_items - count) * (length - 1):
                    break
                self.take(length, count)
                for rest in self.fillings(
                    total - count * length, n_items - count, length - 1
                ):
                    yield (length,) * count + rest
                self.take(length, -count)

    def dominated(self, subset: Bin, waste: int) -> bool:
        """Check whether an unpacked item could be added to the subset, or replace one shorter item or several items."""
        subset_sums, multi_sums = set(), {0}
        for length in subset:
            multi_sums |= {total + length for total in subset_sums}
            subset_sums |= multi_sums - {0} | {length}
        swaps = [(total, total + waste) for total in multi_sums] + [
            (length + 1, length + waste) for length in subset
        ]
        self.steps -= len(swaps)
        return any(self.between(*swap) for swap in swaps)

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest unpacked item, fullest first."""
        largest = self.present[-1]
        self.take(largest)
        residual = self.capacity - largest
        for waste in range(min(residual, max_waste) + 1):
            for n_items in range(
                (residual - waste) // self.present[0] + 1 if self.present else 1
            ):
                self.steps -= 1
                for subset in self.fillings(residual - waste, n_items, largest):
                    if not self.dominated(subset, waste):
                        yield largest, *subset
            if self.steps < 0:
                break
        self.take(largest, -1)


def complete_bins(lengths: list[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of length 1 to `capacity` into the fewest bins found within `max_steps` search steps.

    The result is optimal if the search finishes within its budget, and never worse than best-fit decreasing. That
    heuristic provides the initial incumbent, and further candidates by completing the deepest partial solutions.
    """
    best, bound, total = (
        best_fit_decreasing(lengths, capacity),
        bin_count_lower_bound(lengths, capacity),
        sum(lengths),
    )
    search = _BinCompletionSearch(lengths, capacity, max_steps)
    path: list[Bin] = []
    path_waste = max_depth = 0

    def get_waste_budget() -> int:
        return (len(best) - 1) * capacity - total - path_waste

    stack = [search.completions(get_waste_budget())]
    while stack and len(best) > bound:
        completion = next(stack[-1], None)
        if completion is None:
            if len(path) > max_depth:
                max_depth = len(path)
                remaining = list(search.counts.elements())
                best = min(
                    best, path + best_fit_decreasing(remaining, capacity), key=len
                )
                search.steps -= len(remaining)
            stack.pop()
            path_waste -= capacity - sum(path.pop()) if path else 0
        elif capacity - sum(completion) <= get_waste_budget():
            if search.present:
                path.append(completion)
                path_waste += capacity - sum(completion)
                stack.append(search.completions(get_waste_budget()))
            else:
                best = [*path, completion]
    return best
