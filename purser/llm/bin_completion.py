"""Executor-side bin packing: bin completion (Korf, 2002 and 2003) on a single bounded group of lengths.

Best-fit decreasing provides the initial solution. The search then fills one bin at a time, starting from the longest
remaining item, and branches only on undominated fillings. Targeting one bin fewer fixes the total allowed waste, and a
branch is pruned as soon as it exceeds that. Sets of lengths and of sums are represented as integer bitsets throughout.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = Sequence[int]


def pack_lengths(
    lengths: Sequence[int],
    capacity: int,
    max_fillings: int,
    known: list[Bin] | None = None,
) -> list[Bin]:
    """Pack the lengths, each from 1 to `capacity`, into no more bins than best fit or a `known` solution uses.

    The result is optimal unless the search stops after evaluating `max_fillings` fillings. Ties on bin count go to
    the solution whose least-filled bin is emptier, since a later packing pass can still use that free space.
    """
    best = best_fit_decreasing(lengths, capacity)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    if known is not None and len(known) < len(best):
        best = known
    search = _BinCompletionSearch(lengths, capacity, max_fillings)
    while len(best) > lower_bound and (improved := search.within(len(best) - 1)):
        best = improved
    alternative = search.within(len(best)) or best
    return min(
        best, alternative, key=lambda bins: (len(bins), min(map(sum, bins), default=0))
    )


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place items in descending order of length, each in the fullest bin where it fits."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for length in sorted(lengths, reverse=True):
        if feasible_mask := residual_mask >> length << length:
            residual = (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            residual_mask ^= (not bins_by_residual[residual]) << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_residual[residual - length].append(target_bin)
        residual_mask |= 1 << (residual - length)
    return bins


def bin_count_lower_bound(lengths: Iterable[int], capacity: int) -> int:
    """Bound the bin count by the total length plus the space wasted even if short items could be split across bins."""
    sorted_lengths = sorted(lengths)
    waste = carry = left = 0
    for right in reversed(range(len(sorted_lengths))):
        if right < left:
            break
        residual = capacity - sorted_lengths[right]
        while left < right and sorted_lengths[left] <= residual:
            carry += sorted_lengths[left]
            left += 1
        waste += max(residual - carry, 0)
        carry = max(carry - residual, 0)
    return -(-(sum(sorted_lengths) + waste) // capacity)


def _iter_set_bits_descending(bits: int, max_position: int) -> Iterator[int]:
    """Yield the positions of the set bits, from `max_position` down."""
    bits &= (2 << max_position) - 1
    while bits:
        position = bits.bit_length() - 1
        yield position
        bits ^= 1 << position


class _BinCompletionSearch:
    """Branch-and-bound state: the unpacked items, as per-length counts and a bitset, and the remaining budget."""

    def __init__(
        self, lengths: Sequence[int], capacity: int, max_fillings: int
    ) -> None:
        self.capacity = capacity
        self.total = sum(lengths)
        self.budget = max_fillings
        self.counts = [0] * (capacity + 1)
        self.present = 0
        self._put_back(lengths)

    def within(self, n_bins: int) -> list[Bin] | None:
        """Search depth-first for a solution with at most `n_bins` bins; None if none exists or the budget runs out."""
        bins = []
        branches = []
        spare = n_bins * self.capacity - self.total
        while self.present:
            if len(branches) == len(bins):
                branches.append(self.completions(spare))
            if completion := next(branches[-1], None):
                bins.append(completion)
                spare -= self.capacity - sum(completion)
            elif bins:
                branches.pop()
                spare += self.capacity - sum(bins.pop())
            else:
                return None
        for completion in bins:
            self._put_back(completion)
        return bins

    def completions(self, spare: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the longest item and waste at most `spare`, fullest first.

        A yielded bin's items stay marked as packed until the generator is resumed.
        """
        longest = self.present.bit_length() - 1
        residual = self.capacity - longest
        self._take([longest])
        for filling in self._fillings(residual, max(residual - spare, 0)):
            if self.budget <= 0:
                break
            self.budget -= 1
            self._take(filling)
            if not self._is_dominated(filling, residual - sum(filling)):
                yield longest, *filling
            self._put_back(filling)
        self._put_back([longest])

    def _fillings(self, residual: int, min_total: int) -> Iterator[Bin]:
        """Yield item sets by descending sum. Fewer, evenly sized items come first, saving short ones for later gaps."""
        if residual and self.counts[residual]:
            yield (residual,)
            return
        min_longest_by_sum = None
        for total in range(residual, max(min_total, 1) - 1, -1):
            if self.counts[total]:
                yield (total,)
                # This single item dominates every set with an equal or smaller sum.
                return
            if min_longest_by_sum is None or total in min_longest_by_sum:
                for shorter in _iter_set_bits_descending(self.present, total // 2):
                    if self.counts[total - shorter] > (2 * shorter == total):
                        yield total - shorter, shorter
                min_longest_by_sum = min_longest_by_sum or self._longest_needed(
                    residual
                )
                yield from (
                    items
                    for items in self._summing_to(total, total, min_longest_by_sum)
                    if len(items) > 2
                )
        if min_total == 0:
            yield ()

    def _longest_needed(self, residual: int) -> dict[int, int]:
        """Map each reachable subset sum up to `residual` to the minimum possible length of its longest item."""
        min_longest_by_sum = {0: 0}
        sums = 1
        residual_mask = (2 << residual) - 1
        for length in reversed(list(_iter_set_bits_descending(self.present, residual))):
            previous_sums = sums
            for _ in range(min(self.counts[length], residual // length)):
                sums |= sums << length & residual_mask
            min_longest_by_sum |= dict.fromkeys(
                _iter_set_bits_descending(sums ^ previous_sums, residual), length
            )
        return min_longest_by_sum

    def _summing_to(
        self, total: int, max_length: int, min_longest_by_sum: dict[int, int]
    ) -> Iterator[Bin]:
        """Yield every set of items no longer than `max_length` that sums to `total`, pruning infeasible branches."""
        if total == 0:
            yield ()
        elif total in min_longest_by_sum:
            for length in _iter_set_bits_descending(
                self.present >> min_longest_by_sum[total] << min_longest_by_sum[total],
                min(total, max_length),
            ):
                for copies in range(min(self.counts[length], total // length), 0, -1):
                    for rest in self._summing_to(
                        total - copies * length, length - 1, min_longest_by_sum
                    ):
                        yield (length,) * copies + rest

    def _is_dominated(self, filling: Bin, waste: int) -> bool:
        """Return whether an unpacked item could be added, replace a shorter item, or replace several items."""
        single_item_sums = multi_item_sums = 0
        for length in filling:
            multi_item_sums |= (multi_item_sums | single_item_sums) << length
            single_item_sums |= 1 << length
        dominating_lengths = (
            (1 | single_item_sums | multi_item_sums) << 1 if waste else 0
        )
        covered_waste = 1
        while covered_waste < waste:
            step = min(covered_waste, waste - covered_waste)
            dominating_lengths = dominating_lengths | dominating_lengths << step
            covered_waste = covered_waste + step
        return bool((dominating_lengths | multi_item_sums) & self.present)

    def _take(self, lengths: Iterable[int]) -> None:
        for length in lengths:
            self.counts[length] -= 1
            if not self.counts[length]:
                self.present ^= 1 << length

    def _put_back(self, lengths: Iterable[int]) -> None:
        for length in lengths:
            self.counts[length] += 1
            self.present |= 1 << length
