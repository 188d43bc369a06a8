"""Material loss reports. Losses are summed exactly and rounded once, to whole units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, try_divide

from lotwise import plant
from lotwise.functions.dates import date_id_to_month_id, month_labels, format_month
from lotwise.functions.labels import truncate_label
from lotwise.reports.ordering import form_order, stage_order, top_generics
from lotwise.star import Star


def whole_units(loss_column: str) -> Column:
    """Return an aggregate expression that sums a loss column and rounds it half away from zero."""
    return F.round(F.sum(loss_column)).cast("long")


def loss_by_stage(star: Star) -> DataFrame:
    """Return the units lost per stage, highest first. Aggregating first leaves only four totals to unpivot."""
    totals = star.loss_totals.agg(
        *(whole_units(f"{stage}_loss").alias(stage) for stage in plant.YIELD_STAGES)
    )
    stage_losses = totals.unpivot(
        [], list(plant.YIELD_STAGES), "stage", "total_loss_units"
    ).dropna()
    return stage_losses.orderBy(desc("total_loss_units"), stage_order())


def estimated_loss_by_stage(star: Star) -> DataFrame:
    """Return `loss_by_stage` with each stage's batch count and its number of derived or imputed yields."""
    is_estimate = col("yield_source").isin(plant.DERIVED, plant.IMPUTED)
    counts = star.fact.groupBy("stage").agg(
        count("yield_pct").alias("batch_count"),
        count_if(is_estimate & col("yield_pct").isNotNull()).alias("estimated_count"),
    )
    return counts.join(loss_by_stage(star), "stage").orderBy(
        desc("total_loss_units"), stage_order()
    )


def _total_loss(star: Star, group_key: str) -> DataFrame:
    batches = star.loss_totals.join(star.products, "product_id")
    return batches.groupBy(group_key).agg(
        whole_units("total_loss").alias("total_loss_units")
    )


def loss_by_form(star: Star) -> DataFrame:
    """Return the units lost across all stages per dosage form, highest first."""
    return _total_loss(star, "dosage_form").orderBy(
        desc("total_loss_units"), "dosage_form"
    )


def top_generics_by_loss(star: Star, n: int = 15) -> DataFrame:
    """Return the top `n` generics by units lost across all stages."""
    top_losses = top_generics(_total_loss(star, "generic_name"), "total_loss_units", n)
    return top_losses.withColumn("generic_short", truncate_label(col("generic_name")))


def monthly_loss(star: Star, year: int = plant.REPORT_YEAR) -> DataFrame:
    """Return blending loss and all-stage loss by blending month, for batches that have a blending yield."""
    totals = (
        star.losses_blended_in(year)
        .groupBy(date_id_to_month_id("dry_blending_date_id").alias("month_id"))
        .agg(
            whole_units("dry_blending_loss").alias("total_loss_units"),
            whole_units("total_loss").alias("all_stage_loss_units"),
        )
    )
    return totals.select(
        *month_labels("month_id"), "total_loss_units", "all_stage_loss_units"
    ).orderBy("month")


def loss_rate_by_month_and_form(star: Star) -> DataFrame:
    """Return loss as a percentage of finished output by month and form, which normalizes for production volume."""
    measured = star.batches.dropna(
        subset=["total_loss", "final_output_units", "dry_blending_date_id"]
    )
    totals = measured.groupBy(
        date_id_to_month_id("dry_blending_date_id").alias("month_id"), "dosage_form"
    ).agg(
        count("*").alias("batch_count"),
        F.sum("total_loss").cast("double").alias("loss_units"),
        F.sum("final_output_units").alias("output_units"),
    )
    return totals.select(
        format_month("month_id").alias("month"),
        *("dosage_form", "batch_count", "loss_units", "output_units"),
        try_divide(col("loss_units") * 100, "output_units").alias("loss_rate_pct"),
    ).orderBy("month", form_order())
