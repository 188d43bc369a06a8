"""Vectorized byte-pair encoding (BPE) merges over many short sequences, stored as ragged NumPy arrays."""

import heapq
from collections.abc import Collection, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np

# Vectorized merging takes one round per merge, so the few sequences longer than this are processed individually.
_LONGEST_IN_ROUNDS = 256
_UTF8_LIMITS = (0x80, 0x800, 0x10000)


class MergeRules:
    """An array-backed BPE vocabulary. Adjacent symbols merge if their pair has a rank, lowest rank first.

    Symbols 0 to 3 represent out-of-vocabulary characters by UTF-8 length. An unmerged character that is not itself
    a token uses byte fallback and costs one token per byte.
    """

    def __init__(self, vocab: Collection[str], ranks: Mapping[tuple[str, str], int]):
        characters = sorted({char for token in vocab for char in token})
        tokens = characters + [token for token in vocab if len(token) > 1]
        symbol_ids = {token: symbol for symbol, token in enumerate(tokens, start=4)}
        self.costs = np.array(
            [
                1,
                2,
                3,
                4,
                *(1 if token in vocab else len(token.encode()) for token in tokens),
            ]
        )

        code_points = np.arange(max(ord(characters[-1]), _UTF8_LIMITS[-1]) + 2)
        self._symbols = np.searchsorted(_UTF8_LIMITS, code_points, side="right").astype(
            np.int32
        )
        self._symbols[[ord(char) for char in characters]] = [
            symbol_ids[char] for char in characters
        ]

        bigrams = {
            symbol_ids[a] << 32 | symbol_ids[b]
            for token in vocab
            for a, b in pairwise(token)
        }
        self._touching = np.array([*sorted(bigrams), np.iinfo(np.int64).max])

        rules = sorted(
            (symbol_ids[left] << 32 | symbol_ids[right], rank, symbol_ids[left + right])
            for (left, right), rank in ranks.items()
            if left in symbol_ids and right in symbol_ids
        )
        self.no_rule = len(rules)
        sentinel = (np.iinfo(np.int64).max, max(ranks.values(), default=0) + 1, 0)
        self._pairs, self.ranks, self.results = np.array([*rules, sentinel]).T.copy()

    @classmethod
    def from_scores(cls, scores: Mapping[str, float]) -> "MergeRules":
        """Build rules that merge any two symbols whose concatenation is a token, highest score first."""
        score_ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        splits = ((token, i) for token in scores for i in range(1, len(token)))
        return cls(
            scores,
            {(token[:i], token[i:]): score_ranks[scores[token]] for token, i in splits},
        )

    def symbols(self, text: str) -> np.ndarray:
        """Map each character to its symbol id."""
        return self._symbols.take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
        )

    def may_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each character pair is adjacent in any token. If not, no merge can cross that boundary."""
        pairs = left.astype(np.int64) << 32 | right
        return self._touching[np.searchsorted(self._touching, pairs)] == pairs

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rule index for each symbol pair, or `no_rule`, which ranks last."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, indices, self.no_rule).astype(
            np.int32
        )

    @cached_property
    def by_pair(self) -> dict[int, tuple[int, int]]:
        """A mapping from each pair to its rank and merged symbol, for scalar lookups."""
        return dict(
            zip(self._pairs.tolist(), zip(self.ranks.tolist(), self.results.tolist()))
        )


def _count_in_rounds(
    symbols: np.ndarray, lengths: np.ndarray, rules: MergeRules
) -> np.ndarray:
    """Count tokens by merging each sequence's lowest-rank pair per round (leftmost on ties) until none remain."""
    counts = np.zeros(len(lengths), np.int64)
    active = np.arange(len(lengths))
    rule_ids = rules.find(symbols, np.roll(symbols, -1))
    rule_ids[np.cumsum(lengths) - 1] = rules.no_rule
    while len(active):
        ends = np.cumsum(lengths)
        starts = ends - lengths
        best_idx = (
            np.minimum.reduceat(
                rules.ranks[rule_ids] << 32 | np.arange(len(symbols)), starts
            )
            & 0xFFFFFFFF
        )
        can_merge = rule_ids[best_idx] != rules.no_rule
        counts[active[~can_merge]] = np.add.reduceat(rules.costs[symbols], starts)[
            ~can_merge
        ]

        merge_idx = best_idx[can_merge]
        symbols[merge_idx] = rules.results[rule_ids[merge_idx]]
        rule_ids[merge_idx] = rules.no_rule
        with_prev = merge_idx[merge_idx > starts[can_merge]]
        with_next = merge_idx[merge_idx + 2 < ends[can_merge]]
        rule_ids[with_prev - 1] = rules.find(symbols[with_prev - 1], symbols[with_prev])
        rule_ids[with_next] = rules.find(symbols[with_next], symbols[with_next + 2])

        keep_mask = np.repeat(can_merge, lengths)
        keep_mask[merge_idx + 1] = False
        symbols = symbols[keep_mask]
        rule_ids = rule_ids[keep_mask]
        active = active[can_merge]
        lengths = lengths[can_merge] - 1
    return counts


def _count_long(symbols: list[int], rules: MergeRules) -> int:
    """Count tokens in one long sequence using a heap of pairs, in the same merge order as `_count_in_rounds`."""
    symbols = [-1, *symbols, -1]
    next_idx = list(range(1, len(symbols) + 1))
    prev_idx = list(range(-1, len(symbols) - 1))
    heap: list[tuple[int, int, int]] = []

    def get_rule(position: int) -> tuple[int, int] | None:
        return rules.by_pair.get(symbols[position] << 32 | symbols[next_idx[position]])

    def push_pair(position: int) -> None:
        if rule := get_rule(position):
            heapq.heappush(heap, (rule[0], position, rule[1]))

    for position in range(1, len(symbols) - 2):
        push_pair(position)
    while heap:
        rank, position, merged_symbol = heapq.heappop(heap)
        if get_rule(position) == (rank, merged_symbol):
            right_idx = next_idx[position]
            symbols[position], symbols[right_idx] = merged_symbol, -1
            next_idx[position] = next_idx[right_idx]
            prev_idx[next_idx[position]] = position
            push_pair(prev_idx[position])
            push_pair(position)
    return int(rules.costs[[symbol for symbol in symbols if symbol >= 0]].sum())


def count_symbols(
    symbols: np.ndarray, lengths: np.ndarray, rules: MergeRules
) -> np.ndarray:
    """Count tokens per sequence after all merges. `symbols` concatenates the sequences, which must be non-empty."""
    sequence_starts = np.cumsum(lengths) - lengths
    is_start = ~rules.may_join(np.roll(symbols, 1), symbols)
    is_start[sequence_starts] = True
    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts, append=len(symbols))

    counts = np.zeros(len(starts), np.int64)
    is_short = sizes <= _LONGEST_IN_ROUNDS
    counts[is_short] = _count_in_rounds(
        symbols[np.repeat(is_short, sizes)], sizes[is_short], rules
    )
    for segment in np.flatnonzero(~is_short):
        counts[segment] = _count_long(
            symbols[starts[segment] : starts[segment] + sizes[segment]].tolist(), rules
        )
    return np.add.reduceat(counts, np.searchsorted(starts, sequence_starts))
