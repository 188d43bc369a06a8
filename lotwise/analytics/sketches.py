"""Percentiles and distinct counts from histograms and sketches whose size is bounded regardless of row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
)

from lotwise.functions.dates import month_start
from lotwise.operators.histograms import histogram, percentile
from lotwise.operators.measures import get_dated_runs
from lotwise.reports.ordering import form_order, stage_order
from lotwise.star import Star

_PERCENTILES = (5, 25, 50, 75, 95)
# Maps each time grain to the date format used to label its periods.
_GRAINS = {"month": "yyyy-MM", "quarter": "yyyy-'Q'Q", "year": "yyyy", "all": "'all'"}
_DISTINCT_COUNT_COLUMNS = {"job_orders": "jo_id", "products": "product_id"}
_TASKS_PER_SUMMARY = 1000


def approx_yield_percentiles(star: Star) -> DataFrame:
    """Compute yield percentiles per stage and dosage form.

    Stored yields have only 15,001 possible values, so a histogram is as small as a quantile sketch and is exact.
    """
    group_cols = ["stage", "dosage_form"]
    bins = histogram(
        star.fact.join(star.products, "product_id"), group_cols, "yield_pct"
    )
    percentiles = (
        percentile("yield_pct", percent).cast("double").alias(f"p{percent:02d}")
        for percent in _PERCENTILES
    )
    return (
        bins.groupBy(*group_cols)
        .agg(F.sum("count").alias("batch_count"), *percentiles)
        .orderBy(stage_order(), form_order())
    )


def monthly_summaries(fact: DataFrame, precision: int = 15) -> DataFrame:
    """Count stage runs and build HyperLogLog sketches of job orders and products for each `month_id`.

    The default precision gives a standard error of 0.6%. A month may have several summary rows, so summaries from
    separate loads can be appended, and no single task has to merge the sketches of all the others.
    """
    partition_group = expr(f"spark_partition_id() DIV {_TASKS_PER_SUMMARY}")
    sketches = (
        hll_sketch_agg(column, precision).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    grouped = (
        get_dated_runs(fact)
        .withColumn("part", partition_group)
        .groupBy("month_id", "part")
    )
    return grouped.agg(count("*").alias("stage_runs"), *sketches).drop("part")


def distinct_counts_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate distinct job orders and products per month, quarter, year and overall, using only `monthly_summaries`."""
    month = month_start("month_id")
    periods = (
        struct(lit(grain).alias("grain"), date_format(month, pattern).alias("period"))
        for grain, pattern in _GRAINS.items()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    )
    return (
        summaries.select("*", inline(array(*periods)))
        .groupBy("grain", "period")
        .agg(F.sum("stage_runs").alias("stage_runs"), *estimates)
        .orderBy("grain", "period")
    )
