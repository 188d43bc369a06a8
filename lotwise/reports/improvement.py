"""Follow-up reports on yield trends and the potential savings from higher yields."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lag,
    try_divide,
    year,
)

from lotwise import plant
from lotwise.functions.dates import date_id_to_date, format_month, date_id_to_quarter
from lotwise.functions.labels import position_in
from lotwise.functions.ratios import rounded_percent
from lotwise.functions.routes import at_stage
from lotwise.operators.measures import (
    get_dated_runs,
    stage_input_sql,
    get_runs_with_yield,
)
from lotwise.operators.targets import TARGET_KEYS, latest_targets, targets_as_of
from lotwise.reports.loss import whole_units
from lotwise.reports.ordering import form_order, stage_order
from lotwise.star import Star


def monthly_target_attainment(star: Star) -> DataFrame:
    """Return the percentage of runs that met the target effective on their run date, by month and stage.

    Unlike mean yield, this metric cannot be skewed by a few high-yield batches when most batches miss the target.
    """
    runs = targets_as_of(
        get_dated_runs(get_runs_with_yield(star.fact)).join(
            star.products, "product_id"
        ),
        star.targets,
    )
    on_target_count = count_if(~col("below_target"))
    monthly_metrics = (
        runs.filter("target_id IS NOT NULL")
        .groupBy("month_id", "stage")
        .agg(
            count("*").alias("batch_count"),
            on_target_count.alias("on_target_count"),
            rounded_percent(on_target_count, count("*"), 1).alias("on_target_pct"),
        )
    )
    return (
        monthly_metrics.select(format_month("month_id").alias("month"), "*")
        .drop("month_id")
        .orderBy("month", stage_order())
    )


def recoverable_loss(star: Star) -> DataFrame:
    """Return the units saved per generic and stage if below-target runs had matched the latest target, largest first."""
    stage_structs = (
        expr(
            f"struct('{stage}' AS stage, {stage_input_sql(stage)} AS input_units, {stage}_yield AS stage_yield)"
        )
        for stage in plant.YIELD_STAGES
    )
    return (
        star.batches.select(
            "generic_name", "dosage_form", inline(array(*stage_structs))
        )
        .join(latest_targets(star.targets), TARGET_KEYS)
        .filter("stage_yield < target_yield")
        .withColumn("shortfall", expr("input_units * (target_yield - stage_yield)"))
        .groupBy("generic_name", "stage")
        .agg(
            count("*").alias("below_target_count"),
            whole_units("shortfall").alias("recoverable_units"),
        )
        .orderBy(desc("recoverable_units"), "generic_name", stage_order())
    )


def quarterly_yield_review(
    star: Star, yield_threshold: Decimal = plant.LOW_YIELD
) -> DataFrame:
    """Return the percentage of batches with a final yield below the threshold, by generic, form and completion quarter.

    `change_points` is the change from the most recent prior quarter with batches. A positive change is worse.
    """
    final_runs = star.final_runs.filter("date_id IS NOT NULL AND yield_pct IS NOT NULL")
    period_columns = year(date_id_to_date("date_id")).alias("year"), date_id_to_quarter(
        "date_id"
    ).alias("quarter")
    low_yield_count = count_if(col("yield_pct") < yield_threshold)
    quarterly_metrics = final_runs.groupBy(
        "generic_name", "dosage_form", *period_columns
    ).agg(
        count("*").alias("batch_count"),
        low_yield_count.alias("low_yield_count"),
        rounded_percent(low_yield_count, count("*"), 1).alias("low_yield_pct"),
    )
    previous_pct = lag("low_yield_pct").over(
        Window.partitionBy("generic_name", "dosage_form").orderBy("year", "quarter")
    )
    report = quarterly_metrics.withColumn(
        "change_points", F.round(col("low_yield_pct") - previous_pct, 1)
    )
    return report.orderBy("generic_name", form_order(), "year", "quarter")


def yield_cascade(star: Star) -> DataFrame:
    """Return how often a batch misses its target after missing it at the previous stage, by generic, form and transition.

    If this rate is much higher than after an on-target stage, the formulation is a more likely cause than either
    stage. Each run is compared with the target effective on its run date. Runs without a yield or target are excluded.
    """
    runs = targets_as_of(
        get_dated_runs(get_runs_with_yield(star.fact)).join(
            star.products, "product_id"
        ),
        star.targets,
    )
    below_target_flags = (
        at_stage(stage, "below_target").alias(stage) for stage in plant.YIELD_STAGES
    )
    batches = (
        runs.groupBy("jo_id")
        .agg(*below_target_flags)
        .join(star.job_orders, "jo_id")
        .join(star.products, "product_id")
    )
    transitions = [
        expr(f"struct('{name}' AS leg, {from_stage} AS up, {to_stage} AS down)")
        for name, (from_stage, to_stage) in plant.STAGE_TRANSITIONS.items()
    ]
    upstream_low = col("up")
    downstream_low = col("down")
    return (
        batches.select("generic_name", "dosage_form", inline(array(*transitions)))
        .dropna(subset=["up", "down"])
        .groupBy("generic_name", "dosage_form", "leg")
        .agg(
            count("*").alias("batch_count"),
            count_if(upstream_low).alias("upstream_low_count"),
            count_if(downstream_low).alias("downstream_low_count"),
            count_if(upstream_low & downstream_low).alias("both_low_count"),
            try_divide(
                100 * count_if(upstream_low & downstream_low), count_if(upstream_low)
            ).alias("low_after_low_pct"),
            try_divide(
                100 * count_if(~upstream_low & downstream_low), count_if(~upstream_low)
            ).alias("low_after_met_pct"),
        )
        .orderBy(
            "generic_name",
            form_order(),
            position_in(col("leg"), plant.STAGE_TRANSITIONS),
        )
    )
