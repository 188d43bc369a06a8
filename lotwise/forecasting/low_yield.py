"""Predict which batches will finish with a low yield, before their final stage runs."""

import math
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, floor, when

from lotwise import plant
from lotwise.forecasting.effects import fit_effects
from lotwise.forecasting.evaluation import Forecast, area_under_roc, build_forecast
from lotwise.functions.dates import date_id_to_date
from lotwise.functions.ratios import clamp
from lotwise.functions.routes import at_stage
from lotwise.operators.measures import (
    get_dated_runs,
    filter_runs_by_stage,
    get_runs_with_yield,
)
from lotwise.runtime.scratch import Scratch
from lotwise.star import Star

# `recent_machine` repeats the machine id for the last year's runs only, to capture machine wear.
_LAYERS = (
    ("machine_id", "blending_band"),
    ("generic_name", "recent_machine"),
    ("product_id", "compression_band"),
)
_LOOKBACK_PERIOD = timedelta(days=365)
_MIN_SCALE = 0.001


def _final_stage_runs(star: Star, cutoff: date) -> DataFrame:
    """Return dated final-stage runs with whole-percent yield features from their batch's earlier stages only."""

    def bucket_yield(stage: str) -> Column:
        return floor(at_stage(stage, "yield_pct") * 100).cast("int")

    upstream_yields_df = (
        get_runs_with_yield(
            filter_runs_by_stage(star.fact, plant.DRY_BLENDING, plant.COMPRESSION)
        )
        .join(star.products, "product_id")
        .filter("stage <> final_stage")
        .groupBy("jo_id")
        .agg(
            bucket_yield(plant.DRY_BLENDING).alias("blending_band"),
            bucket_yield(plant.COMPRESSION).alias("compression_band"),
        )
    )
    run_date = date_id_to_date("date_id")
    runs_df = get_dated_runs(star.final_runs).join(upstream_yields_df, "jo_id", "left")
    return runs_df.select(
        *(
            "fact_id",
            "product_id",
            "generic_name",
            "machine_id",
            "yield_pct",
            "blending_band",
            "compression_band",
        ),
        when(run_date >= cutoff - _LOOKBACK_PERIOD, col("machine_id")).alias(
            "recent_machine"
        ),
        (run_date < cutoff).alias("is_history"),
    )


def predict_low_yield(
    star: Star,
    cutoff: date = plant.FORECAST_FROM,
    threshold: Decimal = plant.LOW_YIELD,
    max_margin: float = 0.04,
) -> Forecast:
    """Train on final-stage runs before `cutoff`, and predict each remaining run's `risk` of a yield below `threshold`.

    The model predicts the yield's margin over the threshold, which is more informative than a pass/fail label.
    The risk is the probability of a negative margin, assuming logistic errors scaled to the training residuals.

    A failed batch says no more about the risk than one a few points short, so training margins are clamped to
    +/- `max_margin`. Pass `math.inf` to disable clamping.
    """
    scratch = Scratch(star.fact.sparkSession)
    runs_df = scratch.keep(_final_stage_runs(star, cutoff))
    margin = clamp(
        (col("yield_pct") - threshold).cast("double"), -max_margin, max_margin
    )
    train_df = runs_df.filter(
        col("is_history") & col("yield_pct").isNotNull()
    ).withColumn("margin", margin)
    model = fit_effects(train_df, "margin", _LAYERS, scratch)

    train_mae = (
        model.predict(train_df)
        .agg(avg(F.abs(col("margin") - col("prediction"))))
        .first()[0]
    )
    scale = max((train_mae or 0.0) / math.log(4), _MIN_SCALE)
    predictions_df = scratch.keep(
        model.predict(runs_df.filter(~col("is_history"))).select(
            "fact_id",
            (col("yield_pct") < threshold).alias("is_low"),
            (1 / (1 + exp(col("prediction") / scale))).alias("risk"),
        )
    )
    return build_forecast(
        "low yield", predictions_df, area_under_roc(predictions_df, "is_low", "risk")
    )
