"""Restatement of previously reported months caused by late-arriving data and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from lotwise.functions.dates import format_month
from lotwise.functions.ratios import mean_yield, yield_sum
from lotwise.operators.measures import get_dated_runs
from lotwise.reports.ordering import stage_order
from lotwise.star import Star

_STATES = ("old", "new")
_TOTALS = ("runs", "planned_units", "output_units")


def _monthly_figures(star: Star, prefix: str) -> DataFrame:
    runs = (
        get_dated_runs(star.fact)
        .drop("batch_size")
        .join(star.job_orders.select("jo_id", "batch_size"), "jo_id")
    )
    return runs.groupBy("month_id", "stage").agg(
        count("*").alias(f"{prefix}_runs"),
        F.sum("batch_size").alias(f"{prefix}_planned_units"),
        F.sum("actual_output_units").alias(f"{prefix}_output_units"),
        mean_yield(yield_sum(col("yield_pct")), count("yield_pct")).alias(
            f"{prefix}_avg_yield"
        ),
    )


def restated_months(before: Star, after: Star) -> DataFrame:
    """Compare run count, planned units, output and mean yield by month and stage between two warehouse snapshots.

    Runs are assigned to a month separately in each snapshot, so a date correction can move a run to another month.
    If a snapshot has no runs for a month and stage, its totals are 0 and its mean is null.
    """
    joined = _monthly_figures(before, "old").join(
        _monthly_figures(after, "new"), ["month_id", "stage"], "full"
    )
    totals = (
        zeroifnull(f"{prefix}_{total}").alias(f"{prefix}_{total}")
        for total in _TOTALS
        for prefix in _STATES
    )
    means = (f"{prefix}_avg_yield" for prefix in _STATES)
    report = joined.select(
        format_month("month_id").alias("month"), "stage", *totals, *means
    )
    return report.orderBy("month", stage_order())
