"""Process control, sketches, name matching and forecasts over the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.analytics import control, formulations, machine_effects, sketches
from lotwise.forecasting import demand, lead_time, low_yield
from lotwise.runtime.scratch import Scratch
from lotwise.sources.tables import write_table
from lotwise.sources.warehouse import open_star


def yield_control_signals(spark: SparkSession, location: str) -> DataFrame:
    """Return stage runs whose yield is outside the control limits from their product's previous 20 runs."""
    return control.yield_control_signals(open_star(spark, location).fact)


def trimmed_control_limits(spark: SparkSession, location: str) -> DataFrame:
    """Compute yield control limits per product and stage, excluding out-of-control runs."""
    return control.trimmed_control_limits(open_star(spark, location).fact)


def machine_product_yield_effects(spark: SparkSession, location: str) -> DataFrame:
    """Compute each machine's mean yield, both raw and adjusted for product mix."""
    return machine_effects.machine_product_yield_effects(open_star(spark, location))


def approx_yield_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute approximate yield percentiles per stage and dosage form."""
    return sketches.approx_yield_percentiles(open_star(spark, location))


def approx_distinct_job_orders(spark: SparkSession, location: str) -> DataFrame:
    """Write monthly summaries and use them to estimate distinct batch and product counts per period."""
    summaries_df = sketches.monthly_summaries(open_star(spark, location).fact)
    return sketches.distinct_counts_by_period(
        write_table(summaries_df, Scratch(spark).path("monthly_summaries"))
    )


def match_equivalent_generics(spark: SparkSession, location: str) -> DataFrame:
    """Return generic names that refer to the same formulation, with their individual and combined volumes."""
    return formulations.match_equivalent_generics(open_star(spark, location))


def formulation_pareto(spark: SparkSession, location: str) -> DataFrame:
    """Compute the top 20 formulations' share of planned volume, grouping equivalent names."""
    return formulations.formulation_pareto(open_star(spark, location))


def ingredient_demand(spark: SparkSession, location: str) -> DataFrame:
    """Compute each active ingredient's contribution to quarterly planned volume, alone and in combinations."""
    return formulations.ingredient_demand(open_star(spark, location))


def forecast_lead_time(spark: SparkSession, location: str) -> DataFrame:
    """Predict each batch's lead time as of its blending date. Logs the model and baseline holdout errors."""
    return lead_time.forecast_lead_time(open_star(spark, location)).predictions.drop(
        "baseline_days"
    )


def predict_low_yield(spark: SparkSession, location: str) -> DataFrame:
    """Predict each final run's risk of a yield below 96%. Logs the holdout ROC AUC."""
    return low_yield.predict_low_yield(open_star(spark, location)).predictions


def forecast_generic_demand(spark: SparkSession, location: str) -> DataFrame:
    """Forecast each generic's planned units for the next six months. Logs the model and baseline holdout errors."""
    return demand.forecast_generic_demand(open_star(spark, location)).predictions.drop(
        "baseline_units"
    )
