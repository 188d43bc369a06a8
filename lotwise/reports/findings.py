"""Management summary of the standard report rows that breach a plant threshold."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, rank, when

from lotwise import plant
from lotwise.operators.rows import union_all
from lotwise.reports import demand, lead_time, loss, machines, products, yields
from lotwise.reports.captions import with_captions
from lotwise.star import Star

# Placeholder for the generic, machine, form or stage when a report is not grouped by that dimension.
ALL = "ALL"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for flagging a metric as a finding. Comparisons use the rounded values from each report."""

    runs_below_target_pct: float = 20
    form_yield_pct: float = 96
    coater_yield_pct: float = 96
    other_machine_yield_pct: float = 97
    lead_time_days: float = plant.SLA_DAYS
    generic_share_pct: float = 15


def _find_threshold_breaches(
    star: Star, limits: Thresholds
) -> dict[str, tuple[DataFrame, str]]:
    """Map each report name to its rows that breach a threshold and the name of the metric column."""
    mean_yield = col("avg_yield_pct")
    is_coater = col("stage") == plant.COATING
    machine_threshold = when(is_coater, limits.coater_yield_pct).otherwise(
        limits.other_machine_yield_pct
    )
    below_target = yields.below_target_rate(star).filter(
        col("below_target_pct") >= limits.runs_below_target_pct
    )
    low_yield_forms = yields.yield_by_form_and_stage(star).filter(
        mean_yield < limits.form_yield_pct
    )
    slow_generics = lead_time.slowest_generics(star, n=None).filter(
        col("avg_lead_time_days") > limits.lead_time_days
    )
    high_share_generics = demand.concentration_pareto(star, n=None).filter(
        col("pct_of_total") > limits.generic_share_pct
    )
    ranked_stages = loss.loss_by_stage(star).withColumn(
        "rank", rank().over(Window.orderBy(desc("total_loss_units")))
    )
    return {
        "below_target_rate": (below_target, "below_target_pct"),
        "yield_by_form_and_stage": (low_yield_forms, "avg_yield_pct"),
        "machine_yield": (
            machines.machine_yield(star).filter(mean_yield < machine_threshold),
            "avg_yield_pct",
        ),
        "yield_underperformers": (
            products.yield_underperformers(star),
            "pct_batches_below_96",
        ),
        "slowest_generics": (slow_generics, "avg_lead_time_days"),
        "concentration_pareto": (high_share_generics, "pct_of_total"),
        "loss_by_stage": (ranked_stages.filter("rank = 1"), "total_loss_units"),
    }


def _as_findings(
    report_name: str, breaches: DataFrame, metric_column: str
) -> DataFrame:
    def resolve_column(*candidates: str, default: str | None = ALL) -> Column:
        return next(
            (col(name) for name in candidates if name in breaches.columns),
            lit(default).cast("string"),
        )

    return breaches.select(
        lit(report_name).alias("report"),
        resolve_column("generic_name", "machine_name").alias("subject"),
        resolve_column("dosage_form").alias("dosage_form"),
        resolve_column("stage").alias("stage"),
        col(metric_column).cast("double").alias("value"),
        resolve_column("stage_label", default=None).alias("stage_label"),
        resolve_column("generic_name_short", "machine_name").alias("caption"),
    )


def management_findings(
    star: Star,
    short_names: Mapping[str, str] | None = None,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the stages, forms, machines and generics that need attention, with their `report`, `value` and captions.

    Includes rows that breach `limits`, all underperforming products and the stage with the highest loss.
    A generic's `caption` is its entry in `short_names`, if it has one.
    """
    return union_all(
        _as_findings(
            report_name, with_captions(breaches, short_names or {}), metric_column
        )
        for report_name, (breaches, metric_column) in _find_threshold_breaches(
            star, limits
        ).items()
    )
