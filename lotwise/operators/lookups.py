"""Look up stored rows by key without a full table scan.

A plain join decodes every stored row, even for a few keys, so a bounded-size predicate on the keys is also pushed down
to let Parquet skip row groups. Large key sets add a hash prefilter (`Sieve`), so that a join that can't broadcast them
shuffles little more than the matching rows. The result is always the same as that of the plain join.
"""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftright

from lotwise.operators.sieve import MAX_KEYS, Sieve
from lotwise.schemas import TEXT

MAX_PUSHDOWN_KEYS = 2_000
MOST_TEXTS = 2_000
MOST_STRETCHES = 10_000
_ID_BUCKET_BITS = 8
_MAX_RANGES = 48
# A large key set leaves few row groups to skip, and each range adds an evaluation cost to every scanned row.
_MAX_RANGES_FOR_LARGE_KEY_SET = 8


def _build_in_predicate(keys: DataFrame, column: str) -> tuple[str, int]:
    """Return an IN predicate for the column's Bloom filters, and the key count. Hex literals avoid escaping."""
    hex_keys = keys.select(F.hex(column)).take(MOST_TEXTS + 1)
    if len(hex_keys) > MOST_TEXTS:
        return "true", keys.count()
    literals = ", ".join(f"string(X'{hex_key}')" for (hex_key,) in hex_keys)
    return f"{column} IN ({literals})" if hex_keys else "false", len(hex_keys)


def _build_range_predicate(keys: DataFrame, column: str) -> tuple[str, int]:
    """Return a predicate for min/max pruning, and the key count. Its ranges cover all ids, split at the widest gaps."""
    aggregates = F.min(column), F.max(column), count("*")
    buckets = sorted(
        keys.groupBy(shiftright(column, _ID_BUCKET_BITS))
        .agg(*aggregates)
        .take(MOST_STRETCHES + 1)
    )
    if len(buckets) > MOST_STRETCHES:
        buckets = [(0, *keys.agg(*aggregates).first())]
    if not buckets:
        return "false", 0
    _, lows, highs, counts = zip(*buckets)
    max_ranges = (
        _MAX_RANGES
        if sum(counts) <= MAX_PUSHDOWN_KEYS
        else _MAX_RANGES_FOR_LARGE_KEY_SET
    )
    split_indices = sorted(
        nlargest(
            max_ranges - 1, range(1, len(lows)), key=lambda i: lows[i] - highs[i - 1]
        )
    )
    ranges = (
        (lows[start], highs[stop - 1])
        for start, stop in pairwise([0, *split_indices, len(lows)])
    )
    return " OR ".join(
        f"{column} >= {low} AND {column} <= {high}" for low, high in ranges
    ), sum(counts)


class KeyLookup:
    """Filter tables by id or string keys from a single-column DataFrame that is cheap to rescan. Nulls never match.

    Set `sift` to false to skip the hash prefilter when the id range alone excludes nearly all stored rows.
    """

    def __init__(self, keys: DataFrame, sift: bool = True):
        (key_field,) = keys.schema
        build_predicate = (
            _build_in_predicate
            if key_field.dataType == TEXT
            else _build_range_predicate
        )
        self._keys = keys.dropna()
        self._column = key_field.name
        self._summary, self._count = build_predicate(self._keys, key_field.name)
        self._sifts = sift and MAX_PUSHDOWN_KEYS < self._count <= MAX_KEYS

    @property
    def is_small(self) -> bool:
        """Whether the key set is small enough for a plain join."""
        return self._count <= MAX_PUSHDOWN_KEYS

    def likely_in(self, stored_df: DataFrame) -> DataFrame:
        """Return all rows that match a key, possibly with false positives. Suitable for prefiltering a join on the keys."""
        filtered_df = stored_df.filter(self._summary)
        prefilter = self._sieve_for(stored_df)
        return prefilter.caught(filtered_df) if prefilter else filtered_df

    def rows_in(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows that match a key. Small key sets are broadcast to avoid shuffling the table."""
        return self.likely_in(stored_df).join(
            self._keys.distinct(), self._column, "left_semi"
        )

    def rows_not_in(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows that match no key. Definite non-matches from the hash prefilter bypass the anti join."""
        prefilter = self._sieve_for(stored_df)
        unmatched_df = (prefilter.caught(stored_df) if prefilter else stored_df).join(
            self._keys, self._column, "left_anti"
        )
        return (
            prefilter.passed(stored_df).unionByName(unmatched_df)
            if prefilter
            else unmatched_df
        )

    def _sieve_for(self, stored_df: DataFrame) -> Sieve | None:
        is_hash_compatible = (
            stored_df.schema[self._column].dataType
            == self._keys.schema[self._column].dataType
        )
        return (
            Sieve.of(self._keys, self._count)
            if self._sifts and is_hash_compatible
            else None
        )
