"""Statistical process control on yields.

Yields are stored with four decimal places, so they convert exactly to integer basis points (`points`). Control limit
checks use integer arithmetic so that rounding errors cannot affect borderline cases.
"""

import math
from collections import deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    sort_array,
    sqrt,
    when,
)

from lotwise.operators.trailing import filter_by_trailing_sums
from lotwise.schemas import DOUBLE, LONG, schema_of

_YIELD_SCALE = 10_000
_SIGMAS = 3


def _yield_basis_points() -> Column:
    return (col("yield_pct") * _YIELD_SCALE).cast("long")


def yield_control_signals(fact: DataFrame, baseline_runs: int = 20) -> DataFrame:
    """Return runs whose yield is more than three standard deviations from the mean of the preceding `baseline_runs`.

    Runs are partitioned by product and stage, and ordered by date and job order.
    """
    n = baseline_runs
    points = col("points")
    total = col("total")
    runs = fact.filter(
        col("date_id").isNotNull() & col("yield_pct").isNotNull()
    ).select(
        "fact_id",
        "product_id",
        "stage",
        "date_id",
        "jo_id",
        "yield_pct",
        _yield_basis_points().alias("points"),
    )
    # The difference from the mean scaled by n, and the sample variance scaled by n * (n - 1).
    scaled_diff = points * n - total
    scaled_variance = col("squares") * n - total * total
    is_signal = scaled_diff * scaled_diff * (n - 1) > scaled_variance * (_SIGMAS**2 * n)
    sum_exprs = {"total": points, "squares": points * points}
    signals = filter_by_trailing_sums(
        runs, ["product_id", "stage"], sum_exprs, n, is_signal
    )
    return signals.select(
        *("fact_id", "product_id", "stage", "date_id", "yield_pct"),
        (total / (n * _YIELD_SCALE)).alias("baseline_mean"),
        (sqrt(scaled_variance / (n * (n - 1))) / _YIELD_SCALE).alias("baseline_sd"),
        when(scaled_diff < 0, "low").otherwise("high").alias("direction"),
    )


def _trim_outliers(histogram: list[list[int]]) -> dict:
    """Iteratively drop outliers from both tails of a sorted [points, count] histogram until no outliers remain."""
    bins = deque(histogram)
    n, total, sum_squares = (
        sum(points**power * count for points, count in bins) for power in range(3)
    )
    while True:
        scaled_variance = n * sum_squares - total**2
        outliers = []
        for index, pop_bin in ((0, bins.popleft), (-1, bins.pop)):
            while (n * bins[index][0] - total) ** 2 * (
                n - 1
            ) > _SIGMAS**2 * n * scaled_variance:
                outliers.append(pop_bin())
        if not outliers:
            stddev = (
                math.sqrt(scaled_variance / (n * (n - 1))) if scaled_variance else 0.0
            )
            return {
                "kept_count": n,
                "centre": total / (n * _YIELD_SCALE),
                "deviation": stddev / _YIELD_SCALE,
            }
        for points, count in outliers:
            n = n - count
            total = total - points * count
            sum_squares = sum_squares - points**2 * count


def _trim_histograms(histograms: pa.Array) -> pa.Array:
    result_type = pa.struct(
        {"kept_count": pa.int64(), "centre": pa.float64(), "deviation": pa.float64()}
    )
    bin_lists = (
        histogram.values.flatten().to_numpy().reshape(-1, 2).tolist()
        for histogram in histograms
    )
    return pa.array([_trim_outliers(histogram) for histogram in bin_lists], result_type)


def trimmed_control_limits(fact: DataFrame, min_batches: int = 20) -> DataFrame:
    """Compute control limits per product and stage, removing out-of-control runs until the limits converge.

    Spark aggregates each group into a histogram, which has at most 15,001 bins since yields lie between 0 and 1.5.
    Trimming runs on that histogram, so the fact table is scanned once regardless of the number of iterations.
    """
    bins = (
        fact.filter(col("yield_pct").isNotNull())
        .groupBy("product_id", "stage", "yield_pct")
        .count()
    )
    histograms = bins.groupBy("product_id", "stage").agg(
        F.sum("count").alias("batch_count"),
        sort_array(collect_list(array(_yield_basis_points(), "count"))).alias("bins"),
    )
    trim_udf = arrow_udf(
        _trim_histograms, schema_of(kept_count=LONG, centre=DOUBLE, deviation=DOUBLE)
    )
    trimmed = histograms.filter(col("batch_count") >= min_batches).withColumn(
        "limits", trim_udf("bins")
    )
    centre = col("limits.centre")
    margin = col("limits.deviation") * _SIGMAS
    return trimmed.select(
        *("product_id", "stage", "batch_count", "limits.kept_count", centre),
        (centre - margin).alias("lower_limit"),
        (centre + margin).alias("upper_limit"),
    )
