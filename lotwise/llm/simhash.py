"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, STOC 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct

from lotwise.llm.columns import identity, unwrap_row, wrap_row
from lotwise.llm.hamming import hamming_links
from lotwise.operators.components import connected_components
from lotwise.runtime.scratch import Scratch

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def _fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, `lower` affects only A-Z, and `split` splits only on ASCII whitespace.
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1), signed=True
    )


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text shorter than a shingle is treated as a single shingle. Null texts and
    texts without words return 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each row's `document` key, its `fingerprint`, and `first`, the canonical document of its group."""
    result_scratch = Scratch(docs.sparkSession)
    doc_key = identity(col("doc_id"), col("text")).alias("document")
    fingerprints_df = result_scratch.keep(
        docs.select(doc_key, simhash(col("text"), shingle_words).alias("fingerprint"))
    )
    nulls_last = struct(col("document.doc_id").isNull().alias("nameless"), "document")

    with Scratch(docs.sparkSession) as scratch:
        # Identical fingerprints are aggregated before the shuffle, so only distinct fingerprints are compared.
        counts_df = fingerprints_df.groupBy("fingerprint").agg(
            F.min(nulls_last).alias("first"), count("*").alias("n")
        )
        distinct_df = scratch.keep(counts_df)
        edges_df = hamming_links(distinct_df, max_distance, tile_size, scratch)
        components_df = connected_components(edges_df, scratch).toDF(
            "fingerprint", "component"
        )
        duplicates_df = distinct_df.join(components_df, "fingerprint", "left").filter(
            "n > 1 OR component IS NOT NULL"
        )
        duplicates_df = scratch.keep(
            duplicates_df.withColumn("component", coalesce("component", "fingerprint"))
        )
        canonical_df = scratch.keep(
            duplicates_df.groupBy("component").agg(
                F.min("first")["document"].alias("first")
            )
        )
        groups_df = result_scratch.keep(
            duplicates_df.select("fingerprint", "component")
            .join(canonical_df, "component")
            .drop("component")
        )
    return fingerprints_df.join(groups_df, "fingerprint", "left").withColumn(
        "first", coalesce("first", "document")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 8192,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its near-duplicate group.

    Groups are the connected components of the graph linking fingerprints within Hamming distance `max_distance`. The
    search is exact, so no pair is missed. Texts without words have fingerprint 0 and are matched like any others.
    Duplicate rows are preserved, and `component_id` is null only if every id in the group is null. `tile_size` affects
    only performance.
    """
    groups_df = _assign_duplicate_groups(docs, shingle_words, max_distance, tile_size)
    return groups_df.select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 8192,
) -> DataFrame:
    """Deduplicate each group from `near_duplicate_groups`, keeping one unmodified row with the smallest id.

    The texts are shuffled at most once, to join against the documents that are dropped or have duplicate rows.
    """
    groups_df = _assign_duplicate_groups(docs, shingle_words, max_distance, tile_size)
    counts_df = groups_df.groupBy(
        "document", (col("document") == col("first")).alias("stays")
    ).count()
    duplicates_df = Scratch(docs.sparkSession).keep(
        counts_df.filter("NOT stays OR count > 1")
    )
    keyed_df = wrap_row(docs).withColumn(
        "document", identity(col("row.doc_id"), col("row.text"))
    )
    deduped_df = keyed_df.join(duplicates_df, "document", "left_anti")
    canonical_dups_df = duplicates_df.filter("stays")
    if not canonical_dups_df.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(canonical_dups_df, "document", "left_semi").dropDuplicates(
                ["document"]
            )
        )
    return unwrap_row(deduped_df)
