"""Link 64-bit fingerprints within a Hamming radius using exact, tiled comparison.

The Hamming distance between two fingerprints is at least the difference between their popcounts (numbers of set bits).
Fingerprints are therefore ordered by popcount and split into tiles of bounded size, and two tiles are compared only
where their popcounts are within the radius. At radius 4 this leaves 57% of all pairs, which is fine for a million
fingerprints but not for a billion.

Larger sets are bucketed first and tiled per bucket. If the bits are split into `radius + k` blocks, two fingerprints
within the radius match on at least `k` of them, so they share a bucket for at least one combination of `k` blocks.
No link is missed, and `k` grows with the input size to keep the work per fingerprint bounded.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lotwise.runtime.scratch import Scratch

# Below this size, the setup overhead per tile pair would exceed the cost of the comparison itself.
_MIN_BUCKET_SIZE = 256
# Comparisons per vectorised step, small enough for the results to fit in the CPU cache.
_BLOCK = 1 << 16


def choose_shared_blocks(num_fingerprints: int, radius: int) -> int:
    """Return the largest shared block count where buckets stay large enough and each block at least halves the pairs."""
    pair_fraction = 1.0
    for shared in count(1):
        num_buckets = 2 ** (64 * shared / (radius + shared))
        next_fraction = comb(radius + shared, shared) / num_buckets
        if (
            num_fingerprints / num_buckets < _MIN_BUCKET_SIZE
            or next_fraction > pair_fraction / 2
        ):
            return shared - 1
        pair_fraction = next_fraction


def _bucket_masks(shared: int, radius: int) -> np.ndarray:
    """Return a bitmask per combination of `shared` blocks. Zero shared blocks gives one zero mask, and one bucket."""
    n_blocks = max(1, radius + shared)
    masks = [
        (1 << high) - (1 << low)
        for low, high in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
    ]
    return np.array(
        [sum(subset) for subset in combinations(masks, shared)], np.uint64
    ).view(np.int64)


def _assign_buckets(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Explode each `fingerprint` into one row per `bucket` it belongs to, with its popcount in `ones`.

    Bucket ids are hashes. A collision merges two buckets, which only adds comparisons.
    """
    masks = _bucket_masks(choose_shared_blocks(fingerprints.count(), radius), radius)
    return fingerprints.withColumn("mask", explode(lit(masks))).selectExpr(
        "fingerprint",
        "bit_count(fingerprint) AS ones",
        "xxhash64(mask, fingerprint & mask) AS bucket",
    )


def _assign_popcount_ranges(bucketed: DataFrame, radius: int) -> DataFrame:
    """Assign each popcount (`ones`) its range of positions, `first` to `last`, in the bucket's popcount order.

    `reach` is the last position whose popcount is within the radius. A window partition has at most 65 rows.
    """

    def running_sum(popcount_offset: int) -> Column:
        window = Window.partitionBy("bucket").orderBy("ones")
        return F.sum("count").over(
            window.rangeBetween(Window.unboundedPreceding, popcount_offset)
        )

    positions = {
        "first": running_sum(0) - col("count"),
        "last": running_sum(0) - 1,
        "reach": running_sum(radius) - 1,
    }
    return bucketed.groupBy("bucket", "ones").count().withColumns(positions)


def _tile_index(place: Column | str, tile_size: int) -> Column:
    return call_function("div", place, lit(tile_size))


def _tile_pairs(ranges: DataFrame, tile_size: int) -> DataFrame:
    """Return the unique (`left`, `right`) tile pairs in each `bucket` that have popcounts within the radius."""
    left_tile = explode(
        sequence(_tile_index("first", tile_size), _tile_index("last", tile_size))
    )
    tiles = (
        ranges.withColumn("left", left_tile)
        .groupBy("bucket", "left")
        .agg(F.max("reach").alias("reach"))
    )
    return tiles.select(
        "bucket",
        "left",
        explode(sequence("left", _tile_index("reach", tile_size))).alias("right"),
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each `a[i]` and `b[i]` in place. Invariant: `roots` maps each node to its set's minimum."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _sort_by_popcount(tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's fingerprints and their popcounts, sorted by popcount and then by value."""
    popcounts = np.bitwise_count(tile.view(np.uint64)).astype(np.int16)
    order = np.lexsort((tile, popcounts))
    return tile[order], popcounts[order]


def link_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare two tiles and return a forest with the same connected components as their pairs within the radius.

    A cluster of near-duplicates therefore yields fewer links than it has members, however many of its pairs match.
    Each chunk of the left tile skips the part of the right tile whose popcounts are outside the radius.
    """
    (left, left_pop), (right, right_pop) = _sort_by_popcount(left), _sort_by_popcount(
        right
    )
    nodes, node_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    # When a tile is paired with itself, each fingerprint only needs to be compared with later ones.
    starts = (
        np.arange(len(left)) + 1
        if np.array_equal(left, right)
        else right_pop.searchsorted(left_pop - radius)
    )
    ends = right_pop.searchsorted(left_pop + radius, side="right")
    chunk_size = max(1, _BLOCK // len(right))
    for offset in range(0, len(left), chunk_size):
        chunk = left[offset : offset + chunk_size]
        candidates = right[starts[offset] : ends[offset + len(chunk) - 1]]
        distances = np.bitwise_count((chunk[:, None] ^ candidates).view(np.uint64))
        if distances.size and distances.min() <= radius:
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), len(candidates)
            )
            _union_sets(
                roots,
                node_ids[offset + rows],
                node_ids[len(left) + starts[offset] + columns],
            )
    has_parent = roots != np.arange(len(nodes))
    return nodes[roots[has_parent]], nodes[has_parent]


def _link_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(*batch.columns):
            a, b = link_tiles(left.values.to_numpy(), right.values.to_numpy(), radius)
            if len(a):
                yield pa.record_batch({"a": a, "b": b})


def hamming_links(
    fingerprints: DataFrame, radius: int, tile_size: int, scratch: Scratch
) -> DataFrame:
    """Return links (`a`, `b`) between distinct `fingerprint` values.

    The links form the same connected components as all pairs within the radius would.
    `tile_size` is an upper bound on the average number of fingerprints per tile. It does not affect the components.
    """
    if not 0 <= radius <= 64:
        raise ValueError(f"the radius must be between 0 and 64, not {radius}")
    bucketed = _assign_buckets(fingerprints, radius)
    ranges = scratch.keep(_assign_popcount_ranges(bucketed, radius))
    # Assign positions within each popcount by hash, so that even the most common popcount needs no sort.
    tile = _tile_index(
        col("first") + pmod(xxhash64("fingerprint"), col("count")), tile_size
    ).alias("tile")
    tiles = (
        bucketed.join(ranges, ["bucket", "ones"])
        .groupBy("bucket", tile)
        .agg(collect_list("fingerprint"))
    )

    # The last join must shuffle in order to distribute the comparisons across the cluster.
    pairs = _tile_pairs(ranges, tile_size)
    for side in ("left", "right"):
        pairs = pairs.join(
            tiles.toDF("bucket", side, f"{side}_members").hint("merge"),
            ["bucket", side],
        )
    return pairs.select("left_members", "right_members").mapInArrow(
        partial(_link_batches, radius=radius), "a long, b long"
    )
