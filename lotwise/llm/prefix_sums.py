"""Running totals within groups of any size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _sum_before(amount: Column, group_col: str, order_col: str) -> Column:
    window = (
        Window.partitionBy(group_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(window) - amount


def prefix_sums(
    df: DataFrame, group_col: str, hash_col: str, amount: Column
) -> DataFrame:
    """Add `before`: the exclusive prefix sum of `amount` within each group, ordered by `hash_col`.

    `hash_col` is a 64-bit hash, so its leading bits split each group into ranges of roughly equal size, and no task
    sorts more than a few ranges of a group. Each range is offset by the total of the preceding ranges. Ties are
    ordered arbitrarily. `df` is read twice and must be deterministic.
    """
    bits = (2 * shuffle_partitions(df.sparkSession) - 1).bit_length()
    bucketed = df.withColumn(
        "range",
        struct(
            col(group_col).alias("group"), shiftright(hash_col, 64 - bits).alias("top")
        ),
    )
    totals = bucketed.groupBy("range").agg(F.sum(amount).alias("total"))
    offsets = totals.select(
        "range",
        _sum_before(col("total"), "range.group", "range.top").alias("range_start"),
    )
    local_sums = bucketed.withColumn(
        "before", _sum_before(amount, "range", hash_col)
    ).join(offsets, "range")
    return local_sums.withColumn("before", col("range_start") + col("before")).drop(
        "range", "range_start"
    )
