"""Bin packing for one group of items: best-fit decreasing, followed by a swap-based local search.

The search takes the least-filled bin as the source and exchanges items with the other underfilled bins: it moves items
out, swaps one for one, or swaps two for one in either direction. Every swap increases the sum of squared bin loads.
Once the source bin is empty or has no improving swap, the search continues with the next least-filled bin.
"""

import bisect
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np

Bins = list[list[int]]

# The item count and total length of a subset of a bin's items.
_SwapCandidate = tuple[int, int]
_EMPTY_CANDIDATE = (0, 0)


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> Bins:
    """Assign each item, longest first, to the bin with the least free space that fits it. Bins hold item indices."""
    bins = []
    gaps = []
    bins_by_gap = defaultdict(list)
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        gap_index = bisect.bisect_left(gaps, lengths[item])
        if gap_index == len(gaps):
            gap, target_bin = capacity, []
            bins.append(target_bin)
        else:
            gap = gaps[gap_index]
            target_bin = bins_by_gap[gap].pop()
            if not bins_by_gap[gap]:
                del gaps[gap_index]
        target_bin.append(item)
        gap -= lengths[item]
        if not bins_by_gap[gap]:
            bisect.insort(gaps, gap)
        bins_by_gap[gap].append(target_bin)
    return bins


def improve_by_swaps(
    bins: Bins, lengths: Sequence[int], capacity: int, max_sweeps: int = 32
) -> Bins:
    """Run the local search until the bin count hits its lower bound, no swap remains or ``max_sweeps`` is reached."""
    min_bins = max(1, -(-sum(lengths) // capacity))
    for _ in range(max_sweeps):
        if (
            len(bins) <= min_bins
            or (new_bins := _Sweep(bins, lengths, capacity).run(len(bins) - min_bins))
            == bins
        ):
            break
        bins = new_bins
    return bins


class _Sweep:
    """One local search pass that uses each underfilled bin as the source once, least-filled first.

    Every subset of up to two items in an unprocessed bin is a swap candidate. Candidates are indexed by item count
    and total length, and then by the bin's gap (free space), so a swap is found without a scan.
    """

    def __init__(self, bins: Bins, lengths: Sequence[int], capacity: int) -> None:
        self._bins, self._lengths = list(bins), lengths
        self._gaps = [capacity - sum(lengths[item] for item in items) for items in bins]
        self._bidders = defaultdict(list)
        self._widest_gap = np.zeros((3, capacity + 1), np.int64)
        for bin_index in range(len(bins)):
            self._enter(bin_index)

    def run(self, excess_bins: int) -> Bins:
        """Process bins until all are visited or ``excess_bins`` are emptied, and return the non-empty bins."""
        while excess_bins and self._bidders[_EMPTY_CANDIDATE]:
            _, source = self._bidders[_EMPTY_CANDIDATE][-1]
            self._withdraw(source)
            while swap := self._largest_trade(source):
                self._exchange(source, *swap)
            excess_bins -= not self._bins[source]
        return [items for items in self._bins if items]

    def _largest_trade(
        self, source: int
    ) -> tuple[int, tuple[int, ...], _SwapCandidate] | None:
        """Return the source bin's best swap as (load reduction, outgoing items, incoming candidate), or None.

        No target bin has a lower load than the source, so any net transfer increases the sum of squared bin loads.
        """
        swaps = []
        for (count, total), source_items in self._sets(source).items():
            deltas = np.arange(min(total, self._widest_gap[_EMPTY_CANDIDATE]), 0, -1)
            fits = (
                deltas[:, None]
                <= self._widest_gap[: 4 - count, total - len(deltas) : total].T
            )
            if fits.any():
                row, target_count = divmod(int(fits.argmax()), fits.shape[1])
                swaps.append(
                    (
                        int(deltas[row]),
                        source_items,
                        (target_count, total - int(deltas[row])),
                    )
                )
        return max(swaps, default=None)

    def _exchange(
        self,
        source: int,
        delta: int,
        source_items: tuple[int, ...],
        candidate: _SwapCandidate,
    ) -> None:
        """Swap items with the best-fit target bin for ``candidate``."""
        _, target = self._bidders[candidate][
            bisect.bisect_left(self._bidders[candidate], (delta,))
        ]
        target_items = self._withdraw(target)[candidate]
        for bin_index, outgoing, incoming in (
            (source, source_items, target_items),
            (target, target_items, source_items),
        ):
            self._bins[bin_index] = [
                *(item for item in self._bins[bin_index] if item not in outgoing),
                *incoming,
            ]
        self._gaps[source] += delta
        self._gaps[target] -= delta
        self._enter(target)

    def _sets(self, bin_index: int) -> dict[_SwapCandidate, tuple[int, ...]]:
        """Map each possible (item count, total length) to a representative subset of up to two of the bin's items."""
        by_length = defaultdict(list)
        for item in self._bins[bin_index]:
            by_length[self._lengths[item]].append(item)
        subsets = {_EMPTY_CANDIDATE: ()} | {
            (1, length): (items[0],) for length, items in by_length.items()
        }
        for length_a, length_b in combinations_with_replacement(by_length, 2):
            if by_length[length_a][0] != by_length[length_b][-1]:
                subsets[2, length_a + length_b] = (
                    by_length[length_a][0],
                    by_length[length_b][-1],
                )
        return subsets

    def _enter(self, bin_index: int) -> None:
        for candidate in self._sets(bin_index) if self._gaps[bin_index] else ():
            bisect.insort(self._bidders[candidate], (self._gaps[bin_index], bin_index))
            self._widest_gap[candidate] = self._bidders[candidate][-1][0]

    def _withdraw(self, bin_index: int) -> dict[_SwapCandidate, tuple[int, ...]]:
        subsets = self._sets(bin_index)
        for candidate in subsets:
            target_bins = self._bidders[candidate]
            del target_bins[
                bisect.bisect_left(target_bins, (self._gaps[bin_index], bin_index))
            ]
            self._widest_gap[candidate] = target_bins[-1][0] if target_bins else 0
        return subsets
