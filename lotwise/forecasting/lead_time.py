"""Predict a batch's lead time on its blending date, so that delays can be flagged early."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    month,
)

from lotwise import plant
from lotwise.forecasting.effects import fit_effects
from lotwise.forecasting.evaluation import Forecast, absolute_errors, build_forecast
from lotwise.functions.dates import date_id_to_date
from lotwise.runtime.scratch import Scratch
from lotwise.star import Star

# All of these features are known on the blending date. The month is a proxy for seasonal congestion.
_LAYERS = (
    ("dosage_form", "blend_month"),
    ("generic_name", "blender_id"),
    ("product_id", "size_band"),
)


def _blended_batches(star: Star) -> DataFrame:
    blending_date = date_id_to_date("dry_blending_date_id")
    return star.batches.filter("dry_blending_date_id IS NOT NULL").select(
        *("jo_id", "product_id", "generic_name", "dosage_form"),
        col("dry_blending_machine_id").alias("blender_id"),
        blending_date.alias("dry_blending_date"),
        date_id_to_date("final_date_id").alias("final_date"),
        month(blending_date).alias("blend_month"),
        floor(log2("batch_size")).alias("size_band"),
        col("lead_time_days").alias("actual_days"),
    )


def forecast_lead_time(star: Star, cutoff: date = plant.FORECAST_FROM) -> Forecast:
    """Train on batches finished before `cutoff`, and predict the lead time in days of those blended on or after it.

    Effects are fitted on a log scale because delays are multiplicative, and so that an outlier batch delayed for
    months doesn't skew its product's effect. The baseline predicts each dosage form's mean.
    """
    scratch = Scratch(star.fact.sparkSession)
    batches_df = scratch.keep(_blended_batches(star))
    blended_before_cutoff = col("dry_blending_date") < cutoff
    train_df = batches_df.filter(blended_before_cutoff & (col("final_date") < cutoff))
    log_days = log1p(greatest("actual_days", lit(0)))
    model = fit_effects(
        train_df.withColumn("log_days", log_days), "log_days", _LAYERS, scratch
    )

    form_means_df = train_df.groupBy("dosage_form").agg(
        avg("actual_days").alias("form_mean")
    )
    predicted_days = greatest(expm1("prediction"), lit(0.0))
    predictions_df = (
        model.predict(batches_df.filter(~blended_before_cutoff))
        .join(form_means_df, "dosage_form", "left")
        .select(
            *("jo_id", "actual_days", predicted_days.alias("predicted_days")),
            coalesce("form_mean", predicted_days).alias("baseline_days"),
        )
    )
    predictions_df = scratch.keep(predictions_df)
    errors = absolute_errors(
        predictions_df, "actual_days", "predicted_days", "baseline_days"
    )
    return build_forecast("lead time", predictions_df, errors)
