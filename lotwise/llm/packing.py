"""Bin packing of document pieces into as few training sequences as possible, without splitting them further."""

from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from lotwise.llm.columns import unwrap_row
from lotwise.llm.packing_plan import PackingPattern, plan_sequences
from lotwise.llm.prefix_sums import prefix_sums
from lotwise.runtime.scratch import Scratch
from lotwise.sources.tables import create_small_table

_RUN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def _runs(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the plan as runs, each spreading a rank range of same-length pieces evenly over consecutive sequences."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, group in groupby(pattern.lengths):
            per_sequence = len(list(group))
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + per_sequence * pattern.count
            yield length, first_rank, next_rank[
                length
            ], per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += pattern.count


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` (consecutive from 0) and an `offset`. Pieces in a sequence are contiguous.

    The input needs `doc_id`, a `piece` number and a `length` from 1 to `capacity`. Every row gets its own slot,
    including duplicates. Pieces of the same length are ordered by a hash of all columns, so placement is pseudorandom
    but deterministic.

    The plan is built from the length histogram and has at most a few patterns per length. A piece's slot follows from
    its rank within its length, and ranking for a frequent length is parallelized across tasks.
    """
    spark = pieces.sparkSession
    hashed = pieces.select(
        struct("*").alias("row"), "length", xxhash64("*").alias("draw")
    )
    hashed = Scratch(spark).keep(hashed)
    patterns = plan_sequences(
        dict(hashed.groupBy("length").count().collect()), capacity
    )
    runs = create_small_table(
        spark,
        _runs(patterns),
        StructType([StructField(name, LongType()) for name in _RUN_COLUMNS]),
    )

    ranked = prefix_sums(hashed, "length", "draw", lit(1))
    assigned = ranked.join(broadcast(runs), "length").filter(
        "first_rank <= before AND before < end_rank"
    )
    return unwrap_row(
        assigned,
        sequence_id=expr("first_sequence + (before - first_rank) div per_sequence"),
        offset=expr("first_offset + (before - first_rank) % per_sequence * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated, unpadded `ids` and its pieces' `doc_ids` and `offsets`.

    Null and duplicate ids keep their positions. Other columns are dropped, and empty input produces no sequences.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    sequences = (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
    )
    return sequences.toDF("sequence_id", "ids", "doc_ids", "offsets")
