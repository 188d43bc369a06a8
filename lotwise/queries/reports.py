"""Standard reports with default parameters. See `lotwise.reports` for definitions and options."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators.totals import compute_batch_totals
from lotwise.plans.publish import publish_findings, publish_reports
from lotwise.reports import (
    daily,
    dashboard,
    demand,
    downtime,
    improvement,
    lead_time,
    loss,
    machines,
    products,
    volume,
    yields,
)
from lotwise.runtime.scratch import Scratch
from lotwise.sources.tables import write_table
from lotwise.sources.warehouse import open_star


def monthly_batch_count(spark: SparkSession, location: str) -> DataFrame:
    """Count the batches blended in each month of the report year."""
    return volume.monthly_batch_count(open_star(spark, location))


def monthly_batches_by_form(spark: SparkSession, location: str) -> DataFrame:
    """Count batches by blending month and dosage form, across all years."""
    return volume.monthly_batches_by_form(open_star(spark, location))


def monthly_production_totals(spark: SparkSession, location: str) -> DataFrame:
    """Recompute volume, final yield, lead time and loss from all batches, by blending month, generic and form."""
    star = open_star(spark, location)
    return volume.monthly_production_totals(
        compute_batch_totals(star.batches), star.products
    )


def quarterly_output(spark: SparkSession, location: str) -> DataFrame:
    """Return finished units by quarter."""
    return volume.quarterly_output(open_star(spark, location))


def output_by_form(spark: SparkSession, location: str) -> DataFrame:
    """Return finished units by dosage form."""
    return volume.output_by_form(open_star(spark, location))


def top_generics_by_output(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 10 generics by finished units."""
    return products.top_generics_by_output(open_star(spark, location))


def top_generics_by_batches(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 10 generics by batches blended in the report year."""
    return products.top_generics_by_batches(open_star(spark, location))


def top_generics_by_throughput(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 10 generic and dosage form pairs by units processed across all stages."""
    return products.top_generics_by_throughput(open_star(spark, location))


def yield_underperformers(spark: SparkSession, location: str) -> DataFrame:
    """Return the generic and dosage form pairs whose final yield is below 96% in most batches."""
    return products.yield_underperformers(open_star(spark, location))


def machine_utilization(spark: SparkSession, location: str) -> DataFrame:
    """Count batches per machine and stage."""
    return machines.machine_utilization(open_star(spark, location))


def machine_load(spark: SparkSession, location: str) -> DataFrame:
    """Count batches per machine across all stages, in descending order."""
    return machines.machine_load(open_star(spark, location))


def machine_monthly_load(spark: SparkSession, location: str) -> DataFrame:
    """Count batches per granulator and month."""
    return machines.machine_monthly_load(open_star(spark, location))


def blender_size_mix(spark: SparkSession, location: str) -> DataFrame:
    """Count batches per blender and size band."""
    return machines.blender_size_mix(open_star(spark, location))


def machine_yield(spark: SparkSession, location: str) -> DataFrame:
    """Compare machines by mean yield and usage."""
    return machines.machine_yield(open_star(spark, location))


def machine_usage_vs_yield(spark: SparkSession, location: str) -> DataFrame:
    """Return each stage's machines in descending order of usage, with their mean yields."""
    return machines.machine_usage_vs_yield(open_star(spark, location))


def machine_yield_drift(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each machine's yield declines over time."""
    return machines.machine_yield_drift(open_star(spark, location))


def machine_dependency_risk(spark: SparkSession, location: str) -> DataFrame:
    """Return the share of each generic's workload per stage that depends on a single machine."""
    return machines.machine_dependency_risk(open_star(spark, location))


def machine_idle_periods(spark: SparkSession, location: str) -> DataFrame:
    """Return the periods when a machine was idle while its stage was active."""
    return downtime.machine_idle_periods(open_star(spark, location))


def lead_time_by_form(spark: SparkSession, location: str) -> DataFrame:
    """Return mean lead time by dosage form."""
    return lead_time.lead_time_by_form(open_star(spark, location))


def lead_time_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Return mean lead time by blending month."""
    return lead_time.lead_time_by_month(open_star(spark, location))


def slowest_generics(spark: SparkSession, location: str) -> DataFrame:
    """Return the 15 generics with the longest mean lead time."""
    return lead_time.slowest_generics(open_star(spark, location))


def sla_compliance(spark: SparkSession, location: str) -> DataFrame:
    """Return the share of batches finished within the 21-day SLA, by dosage form."""
    return lead_time.sla_compliance(open_star(spark, location))


def sla_breach_drivers(spark: SparkSession, location: str) -> DataFrame:
    """Return the months, machines and generics where breaches of the 21-day SLA are concentrated."""
    return lead_time.sla_breach_drivers(open_star(spark, location))


def lead_time_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Return each generic's wait times between stages."""
    return lead_time.lead_time_breakdown(open_star(spark, location))


def yield_by_stage(spark: SparkSession, location: str) -> DataFrame:
    """Return mean yield by stage."""
    return yields.yield_by_stage(open_star(spark, location))


def yield_by_form_and_stage(spark: SparkSession, location: str) -> DataFrame:
    """Return mean yield by dosage form and stage."""
    return yields.yield_by_form_and_stage(open_star(spark, location))


def monthly_yield_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return mean yield by stage and month."""
    return yields.monthly_yield_trend(open_star(spark, location))


def below_target_rate(spark: SparkSession, location: str) -> DataFrame:
    """Return the share of batches below the current yield target, by stage."""
    return yields.below_target_rate(open_star(spark, location))


def yield_gap_to_target(spark: SparkSession, location: str) -> DataFrame:
    """Compare each stage's mean yield with its target."""
    return yields.yield_gap_to_target(open_star(spark, location))


def monthly_target_attainment(spark: SparkSession, location: str) -> DataFrame:
    """Return the share of each month's runs that met the target effective on the run date."""
    return improvement.monthly_target_attainment(open_star(spark, location))


def quarterly_yield_review(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each generic's share of low-yield batches improves quarter over quarter."""
    return improvement.quarterly_yield_review(open_star(spark, location))


def yield_cascade(spark: SparkSession, location: str) -> DataFrame:
    """Report whether batches that miss their yield target at one stage also miss it at the next."""
    return improvement.yield_cascade(open_star(spark, location))


def recoverable_loss(spark: SparkSession, location: str) -> DataFrame:
    """Return the units that meeting the yield target would save, by generic and stage."""
    return improvement.recoverable_loss(open_star(spark, location))


def loss_by_stage(spark: SparkSession, location: str) -> DataFrame:
    """Return units lost by stage."""
    return loss.loss_by_stage(open_star(spark, location))


def loss_by_form(spark: SparkSession, location: str) -> DataFrame:
    """Return units lost by dosage form."""
    return loss.loss_by_form(open_star(spark, location))


def top_generics_by_loss(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 15 generics by units lost."""
    return loss.top_generics_by_loss(open_star(spark, location))


def monthly_loss(spark: SparkSession, location: str) -> DataFrame:
    """Return blending loss and total batch loss by blending month."""
    return loss.monthly_loss(open_star(spark, location))


def loss_rate_by_month_and_form(spark: SparkSession, location: str) -> DataFrame:
    """Return loss relative to output, by blending month and dosage form."""
    return loss.loss_rate_by_month_and_form(open_star(spark, location))


def seasonal_volume(spark: SparkSession, location: str) -> DataFrame:
    """Return planned units by month and dosage form."""
    return demand.seasonal_volume(open_star(spark, location))


def half_year_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return the generics whose batch count grew most from the first half of the report year to the second."""
    return demand.half_year_growth(open_star(spark, location))


def concentration_pareto(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 20 generics' share of planned volume."""
    return demand.concentration_pareto(open_star(spark, location))


def daily_output_to_date(spark: SparkSession, location: str) -> DataFrame:
    """Return daily finished units with month-to-date, year-to-date and rolling aggregates."""
    return daily.daily_output_to_date(open_star(spark, location))


def daily_work_in_progress(spark: SparkSession, location: str) -> DataFrame:
    """Count the batches in progress on each day."""
    return daily.daily_work_in_progress(open_star(spark, location))


def generic_risk_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Return volume, yield, lead time and loss metrics for each generic."""
    return dashboard.generic_risk_scorecard(open_star(spark, location))


def dashboard_cube(spark: SparkSession, location: str) -> DataFrame:
    """Write and return the dashboard cube of volume, yield and machine usage, with all subtotals."""
    return write_table(
        dashboard.dashboard_cube(open_star(spark, location)),
        Scratch(spark).path("dashboard_cube"),
    )


def publish_report_modules(spark: SparkSession, location: str) -> DataFrame:
    """Write the tables of all seven analysis modules from one warehouse snapshot and return their row counts."""
    return publish_reports(spark, location, Scratch(spark).path("reports"))


def publish_management_findings(spark: SparkSession, location: str) -> DataFrame:
    """Write and return a table of the stages, products and machines that breach plant thresholds, with captions."""
    return publish_findings(spark, location, Scratch(spark).path("reports"))
