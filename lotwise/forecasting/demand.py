"""Forecast each generic's planned units for production and purchasing planning.

Most generics are too sparse to model as individual time series, so the forecast is top-down: the plant total is
forecast from seasonality and growth, then allocated to the generics by share. Each share is adjusted for the
generic's own trend and seasonality, with stronger shrinkage for generics that have fewer batches.
"""

import math
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    cos,
    count,
    date_format,
    exp,
    least,
    lit,
    months_between,
    posexplode,
    sin,
    struct,
    try_divide,
    when,
)

from lotwise import plant
from lotwise.forecasting.evaluation import Forecast, absolute_errors, build_forecast
from lotwise.functions.dates import month_start
from lotwise.operators.measures import get_blending_runs
from lotwise.runtime.scratch import Scratch
from lotwise.star import Star

_MONTHS_PER_YEAR = 12
_BASELINE_MONTHS = 6
# Typical magnitude of a generic's annual trend and seasonal amplitude, as a fraction of its share.
_SLOPE_PRIOR_STDDEV = 0.25


def _monthly_demand(star: Star, first_month: date) -> DataFrame:
    """Aggregate `units` and `batches` by generic and `offset`, the number of months from the first forecast month."""
    blending_df = (
        get_blending_runs(star.fact)
        .select("jo_id", "month_id")
        .join(star.job_orders, "jo_id")
    )
    offset = months_between(month_start("month_id"), lit(first_month)).cast("int")
    return (
        blending_df.join(star.products, "product_id")
        .groupBy("generic_name", "month_id")
        .agg(
            offset.alias("offset"),
            F.sum("batch_size").alias("units"),
            count("*").alias("batches"),
        )
    )


def _plant_forecast(monthly_totals: dict[int, int], months: int) -> list[float]:
    """Forecast the plant's monthly units as the growth-adjusted mean of the same month in prior years."""
    history = {
        offset: monthly_totals.get(offset, 0)
        for offset in range(min(monthly_totals, default=-1), 0)
    }
    prior_year_units = sum(
        units
        for offset, units in history.items()
        if offset + _MONTHS_PER_YEAR in history
    )
    next_year_units = sum(
        units
        for offset, units in history.items()
        if offset - _MONTHS_PER_YEAR in history
    )
    yoy_growth = next_year_units / prior_year_units if prior_year_units else 1.0

    def project_from_prior_years(month: int) -> list[float]:
        same_month_offsets = (
            offset for offset in history if (month - offset) % _MONTHS_PER_YEAR == 0
        )
        return [
            history[offset] * yoy_growth ** ((month - offset) / _MONTHS_PER_YEAR)
            for offset in same_month_offsets
        ]

    return [
        fmean(project_from_prior_years(month) or history.values())
        for month in range(months)
    ]


def _time_features() -> dict[str, Column]:
    """Return the linear trend and annual seasonality features used to adjust a generic's share."""
    years = col("offset") / _MONTHS_PER_YEAR
    return {
        "trend": years,
        "cosine": cos(years * math.tau),
        "sine": sin(years * math.tau),
    }


def _demand_weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of `value`, weighted by `units`."""
    return try_divide(F.sum(value * col("units")), F.sum("units"))


def _generic_profiles(history_df: DataFrame, total_units: int) -> DataFrame:
    """Compute each generic's share of units, batch count, recent monthly mean and demand-weighted feature means."""
    recent_units = when(col("offset") >= -_BASELINE_MONTHS, col("units")).otherwise(0)
    return history_df.groupBy("generic_name").agg(
        try_divide(F.sum("units"), lit(total_units)).alias("share"),
        F.sum("batches").alias("batches"),
        (F.sum(recent_units) / _BASELINE_MONTHS).alias("baseline_units"),
        *(
            _demand_weighted_mean(value).alias(name)
            for name, value in _time_features().items()
        ),
    )


def _expected_share(history_df: DataFrame) -> Column:
    """Return an expression over a generic's profile for its expected share of the plant's units in month `offset`.

    Each feature's slope is one Newton step of a Poisson regression with a normal prior, based on the difference
    between the generic's weighted feature mean and the plant's. The last term preserves the generic's mean share.
    """
    features = _time_features()
    moments = (
        struct(
            _demand_weighted_mean(value),
            _demand_weighted_mean(value * value) - _demand_weighted_mean(value) ** 2,
        )
        for value in features.values()
    )
    log_adjustments = []
    for (name, value), plant_moments in zip(
        features.items(), history_df.agg(*moments).first()
    ):
        mean, variance = (moment or 0.0 for moment in plant_moments)
        slope = (col(name) - mean) / (
            variance + 1 / (col("batches") * _SLOPE_PRIOR_STDDEV**2)
        )
        log_adjustments.append(slope * (value - mean) - slope * slope * variance / 2)
    return least(col("share") * exp(sum(log_adjustments)), lit(1.0))


def forecast_generic_demand(
    star: Star, cutoff: date = plant.FORECAST_FROM, months: int = 6
) -> Forecast:
    """Train on the months before the `cutoff` month, and forecast `months` months for each generic seen in training.

    Observed growth is extrapolated without a cap. The baseline predicts each generic's mean over the last six
    months.
    """
    scratch = Scratch(star.fact.sparkSession)
    first_month = cutoff.replace(day=1)
    demand_df = scratch.keep(_monthly_demand(star, first_month))
    history_df = demand_df.filter("offset < 0")
    # Safe to collect: one row per calendar month.
    monthly_totals = dict(history_df.groupBy("offset").agg(F.sum("units")).collect())
    forecast_months = posexplode(lit(_plant_forecast(monthly_totals, months))).alias(
        "offset", "plant_units"
    )
    predictions_df = scratch.keep(
        _generic_profiles(history_df, sum(monthly_totals.values()))
        .select("*", forecast_months)
        .join(
            demand_df.select("generic_name", "offset", "units"),
            ["generic_name", "offset"],
            "left",
        )
        .select(
            "generic_name",
            date_format(add_months(lit(first_month), "offset"), "yyyy-MM").alias(
                "month"
            ),
            coalesce("units", lit(0)).alias("actual_units"),
            (_expected_share(history_df) * col("plant_units")).alias("forecast_units"),
            "baseline_units",
        )
    )
    errors = absolute_errors(
        predictions_df, "actual_units", "forecast_units", "baseline_units"
    )
    return build_forecast("demand", predictions_df, errors)
