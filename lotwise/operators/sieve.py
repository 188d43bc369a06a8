"""A Bloom filter that splits rows into possible key matches and definite non-matches without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from lotwise.operators.rows import find_duplicate_keys
from lotwise.runtime.scratch import Scratch

_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 20
# Above this many keys, the false positive rate is too high for the filter to save much work.
MAX_KEYS = 24 * _MAX_WORDS


class Sieve:
    """A Bloom filter over a set of keys, stored as a table of 64-bit words. Its bounded size allows broadcasting.

    Every row is returned by either `caught` or `passed`, and rows with equal keys, including nulls, get the same
    result. Key columns must have the same names and types as those used to build the filter.
    """

    def __init__(self, key_columns: Sequence[str], key_hashes: DataFrame, count: int):
        num_words = min(count // _KEYS_PER_WORD + 1, _MAX_WORDS)

        def index_and_mask_sql(hash_sql: str) -> tuple[str, str]:
            bit_mask = " | ".join(
                f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
                for offset in (0, 6, 12)
            )
            return f"pmod(shiftright({hash_sql}, 18), {num_words})", f"({bit_mask})"

        word_index, bit_mask = index_and_mask_sql("digest")
        self._words = broadcast(
            key_hashes.groupBy(expr(f"{word_index} AS _word")).agg(
                expr(f"bit_or({bit_mask}) AS _bits")
            )
        )
        word_index, bit_mask = index_and_mask_sql(f"xxhash64({', '.join(key_columns)})")
        self._has_bits = expr(f"{word_index} = _word AND ({bit_mask} & ~_bits) = 0")

    @staticmethod
    def of(keys: DataFrame, count: int) -> "Sieve":
        """Build a Bloom filter from `keys`, sized for approximately `count` keys."""
        return Sieve(keys.columns, _hash_keys(keys), count)

    @staticmethod
    def of_repeats(keys: DataFrame, scratch: Scratch) -> "Sieve":
        """Build a Bloom filter of the duplicate keys. Only key hashes are shuffled."""
        duplicate_hashes = scratch.keep(
            find_duplicate_keys(_hash_keys(keys), ["digest"]).drop("count")
        )
        return Sieve(keys.columns, duplicate_hashes, duplicate_hashes.count())

    def caught(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter: all true matches plus some false positives."""
        return df.join(self._words, self._has_bits, "left_semi")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return df.join(self._words, self._has_bits, "left_anti")


def _hash_keys(keys: DataFrame) -> DataFrame:
    return keys.select(xxhash64(*keys.columns).alias("digest"))
