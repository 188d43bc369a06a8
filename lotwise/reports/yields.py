"""Yield reports by stage, form and month, and against targets. Means are unweighted across stage runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from lotwise import plant
from lotwise.functions.dates import month_labels
from lotwise.functions.ratios import mean_yield_pct, rounded_percent
from lotwise.operators.measures import get_dated_runs
from lotwise.operators.targets import TARGET_KEYS, latest_targets
from lotwise.reports.ordering import form_order, stage_order
from lotwise.star import Star


def _mean_yields(subtotals: DataFrame, *keys: str) -> DataFrame:
    mean = rounded_percent(F.sum("yield_total"), F.sum("runs"), 2)
    return subtotals.groupBy(*keys).agg(
        mean.alias("avg_yield_pct"), F.sum("runs").alias("batch_count")
    )


def _with_latest_target(star: Star, runs: DataFrame) -> DataFrame:
    """Inner-join runs to their latest target, so that multiple target versions do not duplicate a run."""
    return runs.join(star.products, "product_id").join(
        latest_targets(star.targets), TARGET_KEYS
    )


def yield_by_stage(star: Star) -> DataFrame:
    """Return the mean yield per stage, lowest first."""
    return _mean_yields(star.yields, "stage").orderBy("avg_yield_pct", stage_order())


def yield_by_form_and_stage(star: Star) -> DataFrame:
    """Return the mean yield per dosage form and stage, including stages outside the form's route."""
    form_yields = star.form_yields.filter("dosage_form IS NOT NULL")
    return _mean_yields(form_yields, "dosage_form", "stage").orderBy(
        form_order(), stage_order()
    )


def monthly_yield_trend(star: Star, year: int = plant.REPORT_YEAR) -> DataFrame:
    """Return each stage's mean yield by the month in which that stage ran."""
    means = _mean_yields(get_dated_runs(star.yields, year), "month_id", "stage")
    return means.select(*month_labels("month_id"), "stage", "avg_yield_pct").orderBy(
        "month", stage_order()
    )


def below_target_rate(star: Star) -> DataFrame:
    """Return the percentage of each stage's runs that are strictly below the latest target for their form."""
    below_target_count = F.sum("below_target")
    run_count = F.sum("runs")
    return (
        star.form_yields.filter("target_yield IS NOT NULL")
        .groupBy("stage")
        .agg(
            run_count.alias("total_batches"),
            below_target_count.alias("below_target_count"),
            rounded_percent(below_target_count, run_count, 1).alias("below_target_pct"),
        )
        .orderBy(desc("below_target_pct"), stage_order())
    )


def yield_gap_to_target(star: Star) -> DataFrame:
    """Compare each stage's mean yield with the highest of the latest targets that apply to its runs."""
    stage_yields = (
        _with_latest_target(star, star.fact.filter(col("yield_pct").isNotNull()))
        .groupBy("stage")
        .agg(
            mean_yield_pct(col("yield_pct")).alias("avg_yield_pct"),
            F.max("target_yield_pct").cast("double").alias("target_pct"),
        )
    )
    gap = F.round(col("avg_yield_pct") - col("target_pct"), 2)
    return stage_yields.withColumn("gap", gap).orderBy("gap", stage_order())
