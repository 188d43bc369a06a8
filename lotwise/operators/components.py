"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from lotwise.runtime.scratch import Scratch


def _remap_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative. Unmapped nodes are left unchanged."""
    lookup_df = mapping_df.select(
        col("node").alias(column), col("component").alias("merged_into")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("merged_into", column))
        .drop("merged_into")
    )


def _contract_neighbours(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours. Ranks are rehashed on each iteration."""

    def build_rank(node: str) -> Column:
        node_hash = xxhash64(lit(iteration), node) if iteration else lit(0)
        return struct(node_hash.alias("draw"), col(node).alias("chosen"))

    directed_edges = (
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    )
    neighbours_df = edges_df.select(inline(array(*directed_edges)))
    return neighbours_df.groupBy("node").agg(
        F.min(least(build_rank("node"), build_rank("other")))["chosen"].alias(
            "component"
        )
    )


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each `node` that has an edge (`a`, `b`) to another node to the representative of its `component`.

    Each iteration shrinks the graph by a constant factor on average, so even a long chain takes O(log n) iterations.
    The first iteration picks the lowest node id, so giving likely hubs low ids collapses star graphs immediately.
    """
    mappings = []
    for iteration in count():
        edges_df = edges_df.filter(col("a") != col("b"))
        edges_df = scratch.keep(
            edges_df.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        if edges_df.isEmpty():
            break
        mappings.append(scratch.keep(_contract_neighbours(edges_df, iteration)))
        edges_df = _remap_nodes(
            _remap_nodes(edges_df, "a", mappings[-1]), "b", mappings[-1]
        )

    # Later iterations have fewer nodes, so resolving them first keeps the joins small.
    components_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        components_df = _remap_nodes(mapping_df, "component", components_df)
    return components_df.select("node", "component")
