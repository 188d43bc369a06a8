"""Sort-based exact deduplication. Equality is always determined by the full content, never by a hash."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc_nulls_last,
    get,
    lag,
    lit,
    row_number,
    rpad,
    sort_array,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from lotwise.llm.columns import bind, long_to_hex, null_to_empty, unwrap_row
from lotwise.llm.prefix_sums import shuffle_partitions
from lotwise.runtime.scratch import Scratch

type Normaliser = Callable[[Column], Column]
type Keep = Literal["smallest", "largest"]

_LEADING_BYTES = 16
_CONTENT_DIGITS = 2 * _LEADING_BYTES + 16
_SAMPLES_PER_RANGE = 16
# Ranges are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_RANGES_PER_TASK = 8
# Range bounds are embedded in the query plan. This many take 8 MB and split 100 TB into ranges under 1 GB.
_MAX_RANGES = 1 << 17


def _range_key(content: Column, doc_id: Column) -> Column:
    """Build a fixed-width partitioning key, so that range bounds stay small regardless of text length.

    The hash spreads texts with a common prefix, and the id salts large duplicate groups across adjacent ranges.
    """
    prefix = rpad(F.hex(substring(content, 1, _LEADING_BYTES)), 2 * _LEADING_BYTES, "0")
    return concat(prefix, long_to_hex(xxhash64(content)), long_to_hex(xxhash64(doc_id)))


def _sample_range_bounds(rows: DataFrame) -> list[str]:
    """Return ascending keys that split a sample into equal-sized ranges. They affect load balance, not results."""
    sample_size = _SAMPLES_PER_RANGE * min(
        _RANGES_PER_TASK * shuffle_partitions(rows.sparkSession), _MAX_RANGES
    )
    sample = rows.select("key").sample(
        min(1.0, sample_size / max(rows.count(), 1)), seed=0
    )
    sorted_keys = sort_array(collect_list("key"))
    return sample.agg(
        F.filter(sorted_keys, lambda _, rank: rank % _SAMPLES_PER_RANGE == 0)
    ).first()[0]


def _find_range(key: Column, range_bounds: list[str]) -> Column:
    """Find a key's `range` by binary search, and set `on_edge` if its content may also occur in other ranges."""
    bounds = split(lit(",".join(range_bounds)), ",")
    strides = lit(
        [1 << bit for bit in reversed(range(len(range_bounds).bit_length() + 1))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(get(bounds, index + stride - 1) <= key, index + stride).otherwise(
            index
        )

    def build_result(index: Column) -> Column:
        content_key = substring(key, 1, _CONTENT_DIGITS)
        on_boundary = get(bounds, index - 1).startswith(content_key) | get(
            bounds, index
        ).startswith(content_key)
        return struct(
            index.alias("range"), coalesce(on_boundary, lit(False)).alias("on_edge")
        )

    return aggregate(strides, lit(0), advance, build_result)


def _runs(located: DataFrame, preference: Column) -> DataFrame:
    """Sort each range and find runs of duplicates by comparing each row's full content with the previous row's.

    The first row of a run is flagged as `head`. Content is retained only for the heads of runs on a range boundary.
    """
    by_content = Window.partitionBy("range").orderBy("content", preference)
    is_head = ~lag("content").over(by_content).eqNullSafe(col("content"))
    flagged = located.withColumns(
        {"head": is_head, "position": row_number().over(by_content)}
    )
    flagged = flagged.withColumn(
        "content", when(col("head") & col("on_edge"), col("content"))
    )

    running = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = flagged.withColumn("run", count_if("head").over(running))
    by_run = Window.partitionBy("range", "run")
    head_id = F.max(when(col("head"), col("doc_id")))
    return numbered.withColumns(
        {"run_id": head_id.over(by_run), "run_size": count("*").over(by_run)}
    ).drop("position")


def _with_duplicate_groups(
    rows: DataFrame, normalise: Normaliser | None, keep: Keep
) -> DataFrame:
    """Compute `keep_id`, `group_size` and `kept` for rows with `doc_id`, `text` and a pass-through `row` struct."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    id_agg, preference = (
        (F.min, asc_nulls_last) if keep == "smallest" else (F.max, desc_nulls_last)
    )
    text = (
        null_to_empty(normalise(null_to_empty("text")))
        if normalise
        else null_to_empty("text")
    )
    keyed = rows.select("doc_id", "row", text.cast("binary").alias("content"))
    keyed = keyed.withColumn("key", _range_key(col("content"), col("doc_id")))
    range_bounds = _sample_range_bounds(keyed)
    with_range = keyed.withColumn(
        "place", bind(col("key"), lambda key: _find_range(key, range_bounds))
    )
    runs = _runs(
        with_range.select("doc_id", "row", "content", "place.*"), preference("doc_id")
    )
    runs = Scratch(rows.sparkSession).keep(runs)

    # A group that spans ranges has one head in each, so a window partition holds at most one row per range.
    window = Window.partitionBy("content")
    boundary_runs = runs.filter(col("content").isNotNull()).select(
        "range",
        "run",
        id_agg("run_id").over(window).alias("edge_id"),
        F.sum("run_size").over(window).alias("edge_size"),
    )
    keep_id = coalesce("edge_id", "run_id")
    return runs.join(
        Scratch(rows.sparkSession).keep(boundary_runs), ["range", "run"], "left"
    ).select(
        "row",
        keep_id.alias("keep_id"),
        coalesce("edge_size", "run_size").alias("group_size"),
        (col("head") & col("doc_id").eqNullSafe(keep_id)).alias("kept"),
    )


def mark_exact_duplicates(
    docs: DataFrame, normalise: Normaliser | None = None, keep: Keep = "smallest"
) -> DataFrame:
    """Group documents whose texts are byte-identical, after applying `normalise` if provided.

    Returns every row without its text, adding `group_size`, `keep_id` (the group's smallest or largest id) and
    `kept`, which is true for exactly one row per group, even if that row is duplicated. Null text is treated as
    empty. A null id is chosen only if the group has no non-null id.

    The contents are range-partitioned using sampled bounds, and Spark's external sort then orders each range. The
    texts are shuffled once, and a duplicate group does not have to fit in a single task.
    """
    rows = docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    return unwrap_row(
        _with_duplicate_groups(rows, normalise, keep),
        **{name: col(name) for name in ("keep_id", "group_size", "kept")},
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser | None = None, keep: Keep = "smallest"
) -> DataFrame:
    """Deduplicate documents, returning the rows that `mark_exact_duplicates` flags as `kept` unchanged."""
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    return unwrap_row(_with_duplicate_groups(rows, normalise, keep).filter("kept"))
