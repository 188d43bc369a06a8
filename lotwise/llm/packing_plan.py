"""Sequence packing plans computed from a histogram of piece lengths.

Runtime depends on sequence capacity rather than corpus size: each combination of lengths is applied in bulk, to as
many sequences as the remaining piece counts allow.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import takewhile

type Lengths = tuple[int, ...]


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by `count` sequences, each holding one piece per entry of `lengths`, in that order."""

    lengths: Lengths
    count: int


class _PiecePool:
    """Unassigned pieces, with a hash index from a total length to the combinations that sum to it.

    Single lengths are looked up in `counts`. Pairs are indexed lazily by sum and evicted once either length is
    exhausted. Triples combine a single length with an entry from the pair index.
    """

    def __init__(self, counts: Mapping[int, int]):
        self.counts = Counter(counts)
        self._pairs: dict[int, list[Lengths]] = {}

    def _pairs_making(self, total: int) -> list[Lengths]:
        candidates = self._pairs.get(
            total, ((total - shorter, shorter) for shorter in range(total // 2, 0, -1))
        )
        self._pairs[total] = [
            pair for pair in candidates if self.counts[pair[0]] and self.counts[pair[1]]
        ]
        return self._pairs[total]

    def _complements(self, gap: int) -> Iterator[Lengths]:
        """Yield fills for `gap`, fewest and most balanced first, to save short pieces for gaps only they can fill."""
        yield (gap,) if gap else ()
        yield from self._pairs_making(gap)
        for shortest in filter(self.counts.get, range(gap // 3, 0, -1)):
            yield from (
                (*pair, shortest) for pair in self._pairs_making(gap - shortest)
            )

    def _available(self, lengths: Lengths) -> int:
        return min(self.counts[length] // lengths.count(length) for length in lengths)

    def longest_beside(self, first: int, gap: int) -> Lengths:
        """Return the longest available length that fits `gap`, excluding the `first` piece, or an empty tuple."""
        return next(
            (
                (length,)
                for length in range(gap, 0, -1)
                if self.counts[length] > (length == first)
            ),
            (),
        )

    def complete(
        self, prefix: Lengths, capacity: int, max_pieces: int
    ) -> Lengths | None:
        """Extend `prefix` to fill a sequence exactly, or return None if the pool has no suitable combination."""
        combinations = (
            prefix + suffix for suffix in self._complements(capacity - sum(prefix))
        )
        return next(
            filter(
                self._available,
                takewhile(lambda lengths: len(lengths) <= max_pieces, combinations),
            ),
            None,
        )

    def take(self, lengths: Lengths) -> PackingPattern:
        """Remove a combination from the pool as many times as possible and return the resulting pattern."""
        count = self._available(lengths)
        for length in lengths:
            self.counts[length] -= count
        return PackingPattern(tuple(sorted(lengths, reverse=True)), count)


def _fill_exactly(
    pool: _PiecePool, capacity: int, conservative: bool, max_fillers: int
) -> Iterator[PackingPattern]:
    """Yield exact-fit patterns, longest pieces first, adding at most `max_fillers` other pieces to each.

    In conservative mode, the fill must include the longest piece that fits. A piece longer than half the capacity keeps
    that pairing even if the remaining gap cannot be filled exactly, since best fit would choose the same pairing.
    """
    for first in sorted(pool.counts, reverse=True):
        while pool.counts[first]:
            prefix = (
                (first, *pool.longest_beside(first, capacity - first))
                if conservative
                else (first,)
            )
            lengths = pool.complete(prefix, capacity, 1 + max_fillers)
            if not lengths and not (conservative and 2 * first > capacity):
                break
            yield pool.take(lengths or prefix)


def _best_fit(
    initial_patterns: list[PackingPattern], counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack the remaining pieces with best-fit decreasing, opening a new sequence when no existing one has room."""
    by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    for pattern in initial_patterns:
        by_gap[capacity - sum(pattern.lengths)].append(pattern)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = next(
                (gap for gap in range(length, capacity) if by_gap.get(gap)), capacity
            )
            best = (
                by_gap[gap].pop() if gap < capacity else PackingPattern((), remaining)
            )
            # A sequence remains the best fit as long as it has room for another piece of the same length.
            per_sequence = min(gap // length, remaining)
            num_used = min(best.count, remaining // per_sequence)
            by_gap[gap - per_sequence * length].append(
                PackingPattern(best.lengths + (length,) * per_sequence, num_used)
            )
            if best.lengths and num_used < best.count:
                by_gap[gap].append(PackingPattern(best.lengths, best.count - num_used))
            remaining -= num_used * per_sequence
    return [pattern for patterns in by_gap.values() for pattern in patterns]


def _build_plan(
    counts: Mapping[int, int], capacity: int, conservative: bool, max_fillers: int
) -> list[PackingPattern]:
    pool = _PiecePool(counts)
    initial_patterns = list(_fill_exactly(pool, capacity, conservative, max_fillers))
    return _best_fit(initial_patterns, pool.counts, capacity)


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns covering exactly `counts[length]` pieces of each length, using exact fits and then best fit.

    Greedy exact fitting works best when short pieces are plentiful. When they are scarce, it wastes them on gaps that
    a long piece would almost fill. Both greedy and conservative modes are therefore tried, with up to three, two or
    one filler pieces, and the first plan with the fewest sequences is returned.
    """
    if not all(length is not None and 1 <= length <= capacity for length in counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plans = (
        _build_plan(counts, capacity, conservative, max_fillers)
        for max_fillers in (3, 2, 1)
        for conservative in (False, True)
    )
    return min(plans, key=lambda patterns: sum(pattern.count for pattern in patterns))
