"""Test sharding by hierarchical weighted rendezvous hashing: balance, stability and slot assignment."""

from collections import Counter, defaultdict
from dataclasses import replace
from math import log

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from lotwise.llm.sharding import (
    Leaf,
    assign_shards,
    locate_shard,
    add_shard,
    regular_tree,
    write_shards,
)
from tests.llm.corpora import make_documents, edge_case_rows
from tests.support.compare import assert_same_rows, collect_rows

TREE = regular_tree(3, 2, 4)
KEYS = 50_000


def count_shard_moves(spark, new_tree) -> Counter:
    """Count the keys for each (shard in TREE, shard in `new_tree`) pair."""
    keys_df = spark.range(KEYS, numPartitions=2)
    return Counter(
        collect_rows(
            keys_df.select(
                *(locate_shard(col("id"), tree)["shard"] for tree in (TREE, new_tree))
            )
        )
    )


def reference_shard(key: int, leaves: list[Leaf]) -> int:
    def score_subtree(name: str, members: list[Leaf]) -> float:
        key_hash = xxhash.xxh64_intdigest(
            key.to_bytes(8, "little", signed=True),
            xxhash.xxh64_intdigest(name.encode(), 42),
        )
        return -log(((key_hash >> 11) + 1) / 2**53) / sum(
            leaf.weight for leaf in members
        )

    path = ""
    for level in ("region", "rack", "shard"):
        subtrees = defaultdict(list)
        for leaf in leaves:
            subtrees[f"{path}/{getattr(leaf, level)}"].append(leaf)
        path, leaves = min(
            subtrees.items(), key=lambda subtree: score_subtree(*subtree)
        )
    return leaves[0].shard


def test_locate_shard_matches_reference_implementation(spark):
    weighted = [replace(leaf, weight=0.5 + leaf.shard % 5) for leaf in TREE]
    sharded_df = spark.range(-1000, 1000, numPartitions=2).select(
        "id", locate_shard(col("id"), weighted)["shard"]
    )
    assert_same_rows(
        sharded_df,
        [(key, reference_shard(key, weighted)) for key in range(-1000, 1000)],
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weighted = [replace(leaf, weight=leaf.shard % 5) for leaf in TREE]
    sizes = Counter()
    total_weight = sum(leaf.weight for leaf in weighted)
    for (_, shard), count in count_shard_moves(spark, weighted).items():
        sizes[shard] += count
    expected = [KEYS * leaf.weight / total_weight for leaf in weighted]
    assert [sizes[leaf.shard] for leaf in weighted] == pytest.approx(expected, rel=0.1)


def test_add_shard_moves_rows_only_to_new_shards(spark):
    moves = {
        pair: count
        for pair, count in count_shard_moves(spark, add_shard(add_shard(TREE))).items()
        if pair[0] != pair[1]
    }
    assert {after for _, after in moves} == {24, 25}
    assert sum(moves.values()) == pytest.approx(KEYS * 2 / 26, rel=0.05)


def test_rebalancing_weights_within_rack_does_not_affect_other_racks(spark):
    reweighted = [
        replace(leaf, weight={0: 1.5, 1: 0.5}.get(leaf.shard, 1.0)) for leaf in TREE
    ]
    moves = {
        pair for pair in count_shard_moves(spark, reweighted) if pair[0] != pair[1]
    }
    assert moves == {(1, 0), (2, 0), (3, 0), (1, 2), (1, 3)}


def test_adding_shard_to_rack_moves_rows_only_into_its_region(spark):
    destinations = {
        after
        for before, after in count_shard_moves(spark, [*TREE, Leaf(0, 0, 24)])
        if before != after
    }
    assert 24 in destinations and destinations <= {*range(8), 24}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs = make_documents(
        spark,
        edge_case_rows()
        + [{"doc_id": n if n % 3 else None, "text": str(n)} for n in range(1000, 2500)],
    )
    sharded_df = assign_shards(docs, TREE)
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(collect_rows(sharded_df, "shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert len(slots_by_shard) == 24 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert_same_rows(assign_shards(docs.repartition(7), TREE), collect_rows(sharded_df))


def test_write_shards_writes_all_rows_in_slot_order(spark, tmp_path):
    docs = make_documents(spark, edge_case_rows())
    write_shards(docs, regular_tree(2, 1, 2), str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*docs.columns),
        collect_rows(docs),
    )
    file_slots = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("shards/region=*/rack=*/shard=*/part*")
    ]
    assert file_slots and all(slots == sorted(slots) for slots in file_slots)


def test_write_shards_handles_empty_input_and_replaces_conflicting_column(
    spark, tmp_path
):
    docs = make_documents(spark, ["text"]).withColumns(
        dict.fromkeys(("shard", "draw"), lit("x"))
    )
    write_shards(docs.limit(0), regular_tree(1, 1, 1), str(tmp_path / "empty"))
    write_shards(docs, regular_tree(1, 1, 1), str(tmp_path / "one"))
    assert not list(tmp_path.glob("empty/region=*"))
    assert collect_rows(spark.read.parquet(str(tmp_path / "one")), "shard", "draw") == [
        (0, "x")
    ]


@pytest.mark.parametrize(
    "tree",
    [[], [Leaf(0, 0, 0, 0)], [Leaf(0, 0, 0), Leaf(0, 0, 1, -1)], [Leaf(0, 0, 0)] * 2],
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        locate_shard(col("id"), tree)
