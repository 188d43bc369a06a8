"""Gap-filled daily time series per dosage form.

The fact table is first aggregated to one row per form and day, so the window functions process at most
eight rows (one per form) for each calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from lotwise.functions.dates import date_id_to_date
from lotwise.reports.ordering import form_order
from lotwise.reports.volume import dated_output
from lotwise.star import Star


def _fill_missing_days(daily_totals: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per dosage form and day across the overall date range, filling missing days with zeros."""
    day = col("full_date")
    global_window = Window.partitionBy()
    form_window = Window.partitionBy("dosage_form").orderBy(day)
    with_bounds = daily_totals.withColumns(
        {
            "first_day": F.min(day).over(global_window),
            "last_day": F.max(day).over(global_window),
        }
    )
    date_spine = with_bounds.withColumns(
        {
            "from_day": when(
                lag(day).over(form_window).isNull(), col("first_day")
            ).otherwise(day),
            "to_day": coalesce(date_sub(lead(day).over(form_window), 1), "last_day"),
        }
    ).withColumn("covered_day", explode(sequence("from_day", "to_day")))
    filled_measures = (
        when(col("covered_day") == day, col(name)).otherwise(0).alias(name)
        for name in measures
    )
    return date_spine.select(
        "dosage_form", col("covered_day").alias("full_date"), *filled_measures
    )


def daily_output_to_date(star: Star, rolling_days: int = 30) -> DataFrame:
    """Return finished units per day, with month-to-date and year-to-date totals and a rolling daily mean."""
    daily_totals = (
        dated_output(star)
        .groupBy("dosage_form", "date_id")
        .agg(
            date_id_to_date("date_id").alias("full_date"),
            F.sum("actual_output_units").alias("output_units"),
        )
    )
    total_units = F.sum("output_units")
    form_window = Window.partitionBy("dosage_form").orderBy("full_date")

    def sum_period_to_date(period: str) -> Column:
        return total_units.over(
            form_window.partitionBy("dosage_form", trunc("full_date", period))
        )

    window_metrics = {
        "mtd_units": sum_period_to_date("month"),
        "ytd_units": sum_period_to_date("year"),
        "rolling_avg_units": total_units.over(
            form_window.rowsBetween(1 - rolling_days, Window.currentRow)
        )
        / rolling_days,
    }
    return (
        _fill_missing_days(daily_totals, ["output_units"])
        .withColumns(window_metrics)
        .orderBy(form_order(), "full_date")
    )


def daily_work_in_progress(star: Star) -> DataFrame:
    """Return daily counts of started, finished and in-progress batches, with the mean lead time of those started.

    Each batch emits a start and a finish event instead of one row per active day. A running sum gives the WIP count.
    """

    def build_event(date_column: str, started: int) -> Column:
        return struct(
            col(date_column).alias("full_date"),
            lit(started).alias("started"),
            lit(1 - started).alias("finished"),
            (col("lead_time_days") * started).alias("days_to_finish"),
        )

    measures = ["started", "finished", "days_to_finish"]
    batches = star.lead_times.filter(col("lead_time_days") >= 0)
    events = batches.select(
        "dosage_form",
        inline(array(build_event("start_date", 1), build_event("end_date", 0))),
    )
    daily_totals = events.groupBy("dosage_form", "full_date").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    form_window = Window.partitionBy("dosage_form").orderBy("full_date")
    report = _fill_missing_days(daily_totals, measures).select(
        *("dosage_form", "full_date", "started", "finished"),
        F.sum(col("started") - col("finished")).over(form_window).alias("in_progress"),
        try_divide("days_to_finish", "started").alias("avg_lead_time_days"),
    )
    return report.orderBy(form_order(), "full_date")
