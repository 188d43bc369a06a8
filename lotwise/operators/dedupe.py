"""Deduplicate rows by keeping the last one per key, and report on the dropped duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct

from lotwise.operators.rows import (
    filter_without_pushdown,
    join_null_safe,
    find_duplicate_keys,
)
from lotwise.operators.sieve import Sieve
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import BATCH_KEY, LINEAGE


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = LINEAGE,
    count_as: str | None = None,
) -> DataFrame:
    """Return the entire last row for each key, including its null values. Null keys compare equal.

    Implemented as an aggregation, so each task shuffles one row per key regardless of skew, and streaming
    DataFrames are supported. `count_as` names an optional extra column holding the row count for each key.
    """
    last_row = F.max(
        struct(
            *(
                name
                for name in dict.fromkeys([*order_by, *df.columns])
                if name not in keys
            )
        )
    )
    count_columns = [count_as] if count_as else []
    grouped_df = df.groupBy(*keys).agg(
        last_row.alias("last"), *(count("*").alias(name) for name in count_columns)
    )
    return grouped_df.select(*keys, "last.*", *count_columns).select(
        *df.columns, *count_columns
    )


def keep_last_with_hash_prefilter(
    df: DataFrame, keys: Sequence[str], scratch: Scratch, count_as: str
) -> DataFrame:
    """Deduplicate like `keep_last`, optimized for wide rows that are cheap to rescan and have mostly unique keys.

    Key hashes identify candidate duplicates. Only those rows are shuffled and compared on their actual keys.
    """
    duplicate_filter = Sieve.of_repeats(df.select(*keys), scratch)
    unique_df = duplicate_filter.passed(df).withColumn(count_as, lit(1).cast("long"))
    return unique_df.unionByName(
        keep_last(duplicate_filter.caught(df), keys, count_as=count_as)
    )


def duplicate_rows(sheet: DataFrame, keys: Sequence[str] = BATCH_KEY) -> DataFrame:
    """Return every row with a duplicate key, along with the number of `copies` and an `is_kept` flag."""
    position = struct(*LINEAGE)
    row_keys_df = sheet.select(*LINEAGE, *keys)
    key_counts_df = row_keys_df.groupBy(*keys).agg(
        count("*").alias("copies"), F.max(position).alias("last")
    )
    # An inner join could broadcast `row_keys_df`: its strings compress so well that millions of rows look small to Spark.
    joined_df = join_null_safe(
        row_keys_df, key_counts_df.filter("copies > 1"), keys, "left"
    )
    duplicates_df = filter_without_pushdown(joined_df, isnotnull("copies"))
    return duplicates_df.select(
        *LINEAGE, *keys, "copies", (position == col("last")).alias("is_kept")
    )


def _row_count_columns(count_column: str) -> list[Column]:
    before = coalesce(F.sum(count_column), lit(0))
    remaining = count("*")
    return [
        before.alias("rows_before"),
        (before - remaining).alias("rows_dropped"),
        remaining.alias("rows_remaining"),
    ]


def dedupe_summary(sheet: DataFrame, keys: Sequence[str] = BATCH_KEY) -> DataFrame:
    """Return the input, dropped and remaining row counts for `keep_last`."""
    return sheet.groupBy(*keys).count().agg(*_row_count_columns("count"))


def keep_last_with_metrics(
    sheet: DataFrame, observation: Observation, keys: Sequence[str] = BATCH_KEY
) -> DataFrame:
    """Apply `keep_last` and report the `dedupe_summary` metrics to `observation` without an extra pass."""
    return (
        keep_last(sheet, keys, count_as="copies")
        .observe(observation, *_row_count_columns("copies"))
        .drop("copies")
    )
