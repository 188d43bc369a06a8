"""Lead time reports: calendar days from blending to the final stage. Negative values from misdated stages are included."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    grouping,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from lotwise import plant
from lotwise.functions.dates import date_id_to_date, month_labels, format_month
from lotwise.functions.labels import position_in, truncate_label
from lotwise.functions.ratios import rounded_percent, rounded_ratio
from lotwise.operators.histograms import histogram, percentile
from lotwise.reports.ordering import form_order, top_generics
from lotwise.star import Star


def _mean_lead_time(star: Star, group_key: str) -> DataFrame:
    avg_lead_time = (
        rounded_ratio(F.sum("lead_days"), F.sum("timed"), 1)
        .cast("double")
        .alias("avg_lead_time_days")
    )
    return (
        star.lead_time_totals()
        .groupBy(group_key)
        .agg(avg_lead_time, F.sum("timed").alias("batch_count"))
    )


def lead_time_by_form(star: Star) -> DataFrame:
    """Return the mean lead time per dosage form, longest first."""
    return _mean_lead_time(star, "dosage_form").orderBy(
        desc("avg_lead_time_days"), "dosage_form"
    )


def lead_time_by_month(star: Star) -> DataFrame:
    """Return the mean lead time per blending month."""
    monthly_metrics = _mean_lead_time(star, "month_id")
    return monthly_metrics.select(
        *month_labels("month_id"), "avg_lead_time_days", "batch_count"
    ).orderBy("month")


def slowest_generics(star: Star, min_batches: int = 5, n: int | None = 15) -> DataFrame:
    """Return the generics with the longest mean lead time, among those with at least `min_batches` batches."""
    generics = _mean_lead_time(star, "generic_name").filter(
        col("batch_count") >= min_batches
    )
    return top_generics(generics, "avg_lead_time_days", n).withColumn(
        "generic_short", truncate_label(col("generic_name"))
    )


def sla_compliance(star: Star, days: int = plant.SLA_DAYS) -> DataFrame:
    """Return the percentage of each dosage form's batches that met or breached an SLA of `days` days."""
    status_counts = {
        f"Within {days} Days": F.sum("on_time"),
        f"Exceeded {days} Days": F.sum("timed") - F.sum("on_time"),
    }
    by_form = star.lead_time_totals(days).groupBy("dosage_form")
    form_totals = by_form.agg(
        F.sum("timed").alias("of_form"),
        *(count.alias(status) for status, count in status_counts.items()),
    )
    unpivoted = form_totals.unpivot(
        ["dosage_form", "of_form"], list(status_counts), "sla_status", "batch_count"
    )
    report = unpivoted.withColumn(
        "pct", rounded_percent(col("batch_count"), col("of_form"), 1)
    )
    return (
        report.filter("batch_count > 0")
        .drop("of_form")
        .orderBy(form_order(), "sla_status")
    )


def sla_breach_drivers(star: Star, days: int = plant.SLA_DAYS) -> DataFrame:
    """Break down batches with a lead time above `days` by blending month, final machine and generic."""
    factors = {
        "month": "month_id",
        "machine": "machine_name",
        "generic": "generic_name",
    }
    batches = star.lead_times.join(star.machines, "machine_id", "left")
    factor = coalesce(
        *(when(grouping(column) == 0, name) for name, column in factors.items())
    )
    factor_counts = batches.groupingSets(
        [[column] for column in factors.values()], *factors.values()
    ).agg(
        factor.alias("factor"),
        F.count("*").alias("batch_count"),
        count_if(col("lead_time_days") > days).alias("late_count"),
    )
    late_count = col("late_count")
    report = factor_counts.select(
        "factor",
        coalesce(format_month("month_id"), "machine_name", "generic_name").alias(
            "factor_value"
        ),
        "batch_count",
        late_count,
        (late_count * 100 / col("batch_count")).alias("late_pct"),
        try_divide(
            late_count * 100, F.sum(late_count).over(Window.partitionBy("factor"))
        ).alias("share_of_late_pct"),
    )
    # Batches without a machine get no output row, but still count toward the total of late batches.
    return report.dropna(subset="factor_value").orderBy(
        "factor", late_count.desc(), "factor_value"
    )


def lead_time_breakdown(star: Star) -> DataFrame:
    """Return the mean, exact median, exact 90th percentile and maximum wait between stages for each generic.

    Wait times are whole days within the calendar range, so percentiles are computed from a histogram whose size
    is bounded regardless of a generic's batch count.
    """

    def build_transition_struct(name: str, from_stage: str, to_stage: str) -> Column:
        wait_days = datediff(
            date_id_to_date(f"{to_stage}_date_id"),
            date_id_to_date(f"{from_stage}_date_id"),
        )
        return struct(lit(name).alias("leg"), wait_days.alias("wait"))

    transitions = (
        build_transition_struct(name, *stages)
        for name, stages in plant.STAGE_TRANSITIONS.items()
    )
    wait_times = star.batches.select("generic_name", inline(array(*transitions)))
    return (
        histogram(wait_times, ["generic_name", "leg"], "wait")
        .groupBy("generic_name", "leg")
        .agg(
            F.sum("count").alias("batch_count"),
            (F.sum(col("wait") * col("count")) / F.sum("count")).alias("avg_days"),
            percentile("wait", 50).alias("median_days"),
            percentile("wait", 90).alias("p90_days"),
            F.max("wait").alias("max_days"),
        )
        .orderBy("generic_name", position_in(col("leg"), plant.STAGE_TRANSITIONS))
    )
