"""General-purpose DataFrame helpers for joins, unions, filters and key checks."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode, expr, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false instead of null."""
    return coalesce(reduce(or_, conditions), lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality.

    Also use this to join rows back to their own aggregate. A plain join would reuse the aggregate's partitioning,
    and Spark can split a skewed key across tasks only when both sides come directly from a shuffle.
    """
    right_aliases = {name: f"_right_{name}" for name in keys}
    join_condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows with a generator expression to block Catalyst's predicate pushdown and constraint propagation.

    A plain filter on parsed cells is pushed below the parsing, which is then repeated for every column reference.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def explode_findings(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    findings: Iterable[tuple[Column, Column]],
) -> DataFrame:
    """Emit one row for each (condition, struct) pair whose condition is true for an input row, in a single scan.

    The output contains `passthrough_columns` and the struct's fields.
    """
    candidates = array(*(when(condition, details) for condition, details in findings))
    exploded = df.select(
        *passthrough_columns, explode(candidates).alias("_finding")
    ).filter("_finding IS NOT NULL")
    return exploded.select(*passthrough_columns, "_finding.*")


def find_orphan_rows(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child rows with no matching parent key. As with a foreign key, keys containing a null are skipped."""
    non_null_rows = child.filter(" AND ".join(f"{name} IS NOT NULL" for name in keys))
    return non_null_rows.join(parent.select(*keys), list(keys), "left_anti")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `count`."""
    return df.groupBy(*keys).count().filter("count > 1")
