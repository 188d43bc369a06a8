"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from random import Random

import numpy as np
import pytest

from lotwise.llm import hamming
from lotwise.llm.simhash import drop_near_duplicates, near_duplicate_groups
from lotwise.runtime.scratch import Scratch
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support.compare import assert_same_rows, collect_rows


def to_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def random_walk_hashes(seed: int) -> set[int]:
    """Generate hashes by flipping one to six bits per step, starting from all zeros, all ones and random values."""
    rng, hashes = Random(seed), set()
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        for _ in range(12):
            hashes.add(to_int64(value))
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
    return hashes


def connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_and_groups_match_brute_force(spark):
    original = generate_text(1, 1500)
    variants = [original[offset:] for offset in range(100, 900, 100)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A B C D e",
        "x " * 70_000,
        original,
        original.upper(),
        *variants,
        generate_text(2, 300),
    ]
    fingerprints = [brute_force.fingerprint(text) for text in texts]
    components = brute_force.components(set(fingerprints), radius=4)
    groups = [components[fp] for fp in fingerprints]
    assert len(set(groups)) < len(set(fingerprints)) < len(texts)
    expected = [
        (doc_id, to_int64(fp), groups.index(components[fp]))
        for doc_id, fp in enumerate(fingerprints)
    ]
    assert_same_rows(near_duplicate_groups(make_documents(spark, texts)), expected)


@pytest.mark.parametrize(
    "shared, tile_size, radius",
    [(0, 8, 4), (1, 2, 4), (2, 100, 3), (3, 1, 4), (0, 50, 0)],
)
def test_connected_components_are_independent_of_tiling(
    spark, monkeypatch, shared, tile_size, radius
):
    monkeypatch.setattr(hamming, "choose_shared_blocks", lambda *_: shared)
    hashes = random_walk_hashes(shared)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in hashes], "fingerprint long"
    ).coalesce(2)
    edges = collect_rows(
        hamming.hamming_links(fingerprints_df, radius, tile_size, Scratch(spark))
    )
    assert connected_components(hashes, edges) == brute_force.components(hashes, radius)


@pytest.mark.parametrize("tile_size", [1, 3, 100])
def test_compares_hashes_whose_popcounts_differ_by_exactly_the_radius(spark, tile_size):
    hashes = {
        to_int64((1 << popcount) - 1)
        for popcount in (*range(0, 33, 4), *range(37, 62, 4), 64)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in hashes], "fingerprint long"
    ).coalesce(2)
    groups = connected_components(
        hashes,
        collect_rows(
            hamming.hamming_links(fingerprints_df, 4, tile_size, Scratch(spark))
        ),
    )
    assert (
        groups == brute_force.components(hashes, 4) and len(set(groups.values())) == 2
    )


@pytest.mark.parametrize("block", [1, 1000, 1 << 16])
def test_link_tiles_connects_all_close_pairs_for_any_block_size(monkeypatch, block):
    monkeypatch.setattr(hamming, "_BLOCK", block)
    hashes = random_walk_hashes(5)
    shuffled = np.random.default_rng(0).permutation(sorted(hashes))
    for left, right in ((shuffled[::2], shuffled[1::2]), (shuffled, shuffled[::-1])):
        close_pairs = [
            (a, b)
            for a in left.tolist()
            for b in right.tolist()
            if ((a ^ b) % 2**64).bit_count() <= 4
        ]
        edges = zip(
            *(side.tolist() for side in hamming.link_tiles(left, right, radius=4))
        )
        assert connected_components(hashes, list(edges)) == connected_components(
            hashes, close_pairs
        )


def test_shared_blocks_increase_with_corpus_size_unless_radius_is_too_large():
    block_counts = [
        hamming.choose_shared_blocks(size, radius=4)
        for size in (0, 10**6, 10**7, 10**9, 10**11)
    ]
    assert block_counts == [0, 0, 1, 2, 3]
    assert hamming.choose_shared_blocks(10**11, radius=16) == 0


def test_near_duplicate_cluster_has_fewer_edges_than_nodes():
    cluster = np.array([1 << a | 1 << b for a in range(60) for b in range(a)])
    src, dst = hamming.link_tiles(cluster, cluster, radius=4)
    assert set(src) == {3} and sorted(dst) == sorted(cluster)[1:]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (7, first.upper()),
        (None, first),
        (5, second),
        (None, third),
        (None, third),
    ]
    rows += [(9, None), (8, " ")]
    docs = make_documents(
        spark, ({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, first), (5, second), (None, third), (8, " ")],
    )
