"""Cluster near-duplicate spellings of generic names to extend the manually maintained corrections list."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    levenshtein,
    lit,
    min_by,
    sequence,
    sha2,
    split,
    struct,
    substr,
    unhex,
    when,
)

from lotwise.functions.cells import upper_case
from lotwise.operators.components import connected_components
from lotwise.operators.rows import join_null_safe
from lotwise.runtime.scratch import Scratch


def normalize_name(name: Column) -> Column:
    """The name's upper-case letters and digits, without the word AS: 'Zinc (as oxide)' gives 'ZINCOXIDE'."""
    return array_join(array_remove(split(upper_case(name), "[^A-Z0-9]+"), "AS"), "")


def _digest(text: Column) -> Column:
    """Hash text to a fixed-size key, so the shuffle size per name grows only linearly with its length."""
    return unhex(sha2(text, 256))


def _links(nodes: DataFrame) -> DataFrame:
    """Build edges that connect all normalized names within edit distance 1, without pairwise comparison.

    Two names are within one edit if and only if substituting or inserting a wildcard gives them the same pattern.
    A pattern matches at most 37 names, all within one edit of each other, so each is linked to the smallest node.
    """
    normalized = col("plain")
    position = col("cut")
    prefix = substr(normalized, lit(1), position)
    suffix = substr(normalized, position + 1 + col("replaced"))
    patterns = (
        nodes.withColumn("cut", explode(sequence(lit(0), length(normalized))))
        .withColumn("replaced", explode(lit([0, 1])))
        .filter(position + col("replaced") <= length(normalized))
        .select("node", _digest(concat(prefix, lit("?"), suffix)).alias("pattern"))
    )
    return patterns.select(
        col("node").alias("a"),
        F.min("node").over(Window.partitionBy("pattern")).alias("b"),
    )


def _count_generic_names(sheet: DataFrame) -> DataFrame:
    return (
        sheet.dropna(subset="generic_name")
        .groupBy("generic_name")
        .agg(count("*").alias("row_count"))
    )


def _with_clusters(name_counts: DataFrame, scratch: Scratch) -> DataFrame:
    """Add the normalized name (`plain`) and a `cluster` id to distinct `generic_name` values with their `row_count`."""
    name = col("generic_name")
    normalized = col("plain")
    name_hash = _digest(
        when(normalized != "", normalized).otherwise(concat(lit("?"), name))
    )
    names = scratch.keep(
        name_counts.withColumn("plain", normalize_name(name)).withColumn(
            "form", name_hash
        )
    )

    # Sort the most frequent normalized names first, since typos cluster around them.
    node = struct((-F.sum("row_count")).alias("rarity"), "form").alias("node")
    nodes = names.filter(normalized != "").groupBy("plain", "form").agg(node)
    components = connected_components(_links(nodes), scratch)
    clusters = components.select("node.form", col("component.form").alias("cluster"))
    return names.join(clusters, "form", "left").withColumn(
        "cluster", coalesce("cluster", "form")
    )


def cluster_generic_spellings(sheet: DataFrame) -> DataFrame:
    """Return each raw generic name with its row count, its cluster size and the cluster's most frequent spelling.

    Names are linked if their normalized forms are equal or one edit apart, and each connected component is a
    cluster. A name with no letters or digits forms its own cluster.
    """
    name = col("generic_name")
    clustered = _with_clusters(_count_generic_names(sheet), Scratch(sheet.sparkSession))
    suggestions = clustered.groupBy("cluster").agg(
        min_by(name, struct(-col("row_count"), name)).alias("suggested_name"),
        count("*").alias("cluster_size"),
    )
    with_suggestions = join_null_safe(clustered, suggestions, ["cluster"])
    return with_suggestions.select(name, "row_count", "suggested_name", "cluster_size")


def suggest_corrections(
    sheet: DataFrame, corrections: DataFrame, products: DataFrame
) -> DataFrame:
    """Suggest new corrections by matching each unknown spelling to the nearest stored generic.

    A spelling missing from both the warehouse and the corrections list would create a new generic on the next load.
    Its `candidates` are the stored generics in the same cluster. A cluster can contain different drugs, so candidates
    are ranked by edit `distance` between normalized names, then by frequency in the sheets. `is_tied` flags that a
    generic with a different normalized name is equally close. The number of stored generics does not grow with the
    data, which bounds the comparisons.
    """
    stored = products.select("generic_name", lit(True).alias("is_stored")).distinct()
    names = (
        _count_generic_names(sheet)
        .join(stored, "generic_name", "full")
        .fillna({"row_count": 0, "is_stored": False})
    )
    clustered = _with_clusters(names, Scratch(sheet.sparkSession))
    known = clustered.filter("is_stored").selectExpr(
        "cluster",
        "generic_name AS corrected_name",
        "plain AS known_plain",
        "-row_count AS rarity",
    )
    unknown = clustered.filter("NOT is_stored").withColumnRenamed(
        "generic_name", "raw_name"
    )
    candidate_pairs = unknown.join(corrections, "raw_name", "left_anti").join(
        known, "cluster"
    )
    scored_pairs = candidate_pairs.withColumn(
        "distance", levenshtein("plain", "known_plain")
    )
    first_nearest = F.min(struct("distance", "known_plain"))["known_plain"]
    last_nearest = F.max(struct(-col("distance"), "known_plain"))["known_plain"]
    suggestions = scored_pairs.groupBy("raw_name", "row_count").agg(
        F.min(struct("distance", "rarity", "corrected_name")).alias("best"),
        count("*").alias("candidates"),
        (first_nearest != last_nearest).alias("is_tied"),
    )
    return suggestions.select(
        "raw_name",
        "best.corrected_name",
        "row_count",
        "candidates",
        "best.distance",
        "is_tied",
    )
