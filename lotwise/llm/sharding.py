"""CRUSH-style sharding over a weighted hierarchy of regions, racks and shards (after Weil et al., SC 2006).

Each level uses weighted rendezvous hashing: every child is scored from a hash of the document id and its own name,
scaled by its subtree weight. A child is selected with probability proportional to its weight, and its score is
independent of its siblings. When weights change, a document therefore moves only into a subtree that gained weight or
out of one that lost weight.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from lotwise.llm.columns import bind, unwrap_row
from lotwise.llm.prefix_sums import prefix_sums

_LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Leaf:
    """A shard with its location and weight. Racks are numbered within their region; weight 0 drains a shard."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


type Tree = Sequence[Leaf]


def regular_tree(regions: int, racks_per_region: int, shards_per_rack: int) -> Tree:
    """Build a tree of equally weighted shards, numbered from 0."""
    locations = product(range(regions), range(racks_per_region), range(shards_per_rack))
    return [
        Leaf(region, rack, shard) for shard, (region, rack, _) in enumerate(locations)
    ]


def add_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """Return the tree with a new shard in its own region, so that documents move only into that shard.

    Adding a shard to an existing rack would raise the weight of its region and move documents to nearby shards too.
    """
    return [
        *tree,
        Leaf(
            max(leaf.region for leaf in tree) + 1,
            0,
            max(leaf.shard for leaf in tree) + 1,
            weight,
        ),
    ]


def _build_subtrees(
    leaves: Tree, levels: Sequence[str], parent: str = ""
) -> list[dict]:
    """Build the subtrees at `levels[0]`. Node names are stable when other nodes are added or removed."""
    subtrees = defaultdict(list)
    for leaf in leaves:
        subtrees[f"{parent}/{getattr(leaf, levels[0])}"].append(leaf)
    return [
        {
            "name": name,
            "weight": sum(leaf.weight for leaf in members),
            "below": (
                _build_subtrees(members, levels[1:], name)
                if levels[1:]
                else vars(members[0])
            ),
        }
        for name, members in subtrees.items()
    ]


def _select_node(nodes: Column, key: Column) -> Column:
    """Select the node with the lowest hash score. Scores are exponentially distributed, with the weight as the rate."""

    def score_node(node: Column, index: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(node["name"], key), 11) + 1) / float(
            1 << 53
        )
        return struct(
            (-ln(uniform) / node["weight"]).alias("time"), index.alias("index")
        )

    return nodes[array_min(transform(nodes, score_node))["index"]]


def locate_shard(key: Column, tree: Tree) -> Column:
    """Return the `region`, `rack` and `shard` for a key. Only the children of the nodes on its path are scored."""
    if len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("a shard can stand in only one place")
    if not any(leaf.weight > 0 for leaf in tree) or any(
        leaf.weight < 0 for leaf in tree
    ):
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )
    schema = "struct<region: int, rack: int, shard: int>"
    for _ in _LEVELS:
        schema = f"array<struct<name: string, weight: double, below: {schema}>>"
    subtree = from_json(
        lit(
            json.dumps(
                _build_subtrees([leaf for leaf in tree if leaf.weight > 0], _LEVELS)
            )
        ),
        schema,
    )
    for _ in _LEVELS:
        subtree = bind(subtree, lambda nodes: _select_node(nodes, key)["below"])
    return subtree


def assign_shards(
    docs: DataFrame, tree: Tree, shuffle_by: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot`, a contiguous zero-based index within the shard, to every row.

    The shard depends only on the id and the tree, so rows with the same id, or a null id, share a shard. Slots are
    ordered by a hash of the `shuffle_by` columns, which shuffles each shard deterministically; rows with equal values
    in those columns get adjacent slots. Slots are assigned in parallel across tasks, so shard size is not limited.
    """
    assigned_df = docs.select(
        struct("*").alias("row"),
        locate_shard(col("doc_id"), tree).alias("leaf"),
        xxhash64(*shuffle_by).alias("draw"),
    )
    indexed_df = prefix_sums(assigned_df, "leaf", "draw", lit(1))
    return unwrap_row(
        indexed_df,
        **{level: col("leaf")[level] for level in _LEVELS},
        slot=col("before"),
    )


def write_shards(docs: DataFrame, tree: Tree, location: str) -> None:
    """Write the rows as Parquet to a new location, partitioned by region, rack and shard. Each file is sorted by slot.

    The output has all columns returned by `assign_shards`. Empty shards get no partition directory, so an empty input
    produces none.
    """
    assign_shards(docs, tree).sortWithinPartitions(*_LEVELS, "slot").write.partitionBy(
        *_LEVELS
    ).parquet(location)
