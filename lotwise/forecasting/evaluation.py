"""Holdout evaluation metrics for forecasts."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    try_divide,
)

log = logging.getLogger(__name__)


class Forecast(NamedTuple):
    """Predictions with any known actuals, and their evaluation scores. A score is None if there are no actuals."""

    predictions: DataFrame
    scores: dict[str, float | None]


def build_forecast(
    model_name: str, predictions_df: DataFrame, scores: dict[str, float | None]
) -> Forecast:
    """Log the holdout scores and return them with the predictions as a `Forecast`."""
    log.info("%s, held out: %s", model_name, scores)
    return Forecast(predictions_df, scores)


def absolute_errors(
    df: DataFrame, label_col: str, prediction_col: str, baseline_col: str
) -> dict[str, float | None]:
    """Compute the mean absolute error of the model and its baseline over the rows with a non-null label."""
    label = col(label_col)
    errors_df = df.agg(
        count(label).alias("rows"),
        avg(F.abs(label - col(prediction_col))).alias("mean_absolute_error"),
        avg(F.abs(label - col(baseline_col))).alias("baseline_mean_absolute_error"),
    )
    return errors_df.first().asDict()


def area_under_roc(
    df: DataFrame, label_col: str, risk_col: str
) -> dict[str, float | None]:
    """Compute ROC AUC: the probability that a positive row has a higher risk score than a negative row.

    The result is exact, with ties counting as half. Distinct scores are ranked within at most 10,001 buckets, each
    offset by the cumulative negative count of the lower buckets, which avoids a global sort in a single task.
    """
    counts_df = df.groupBy(risk_col).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    bucketed_df = counts_df.withColumn("band", floor(col(risk_col) * 10_000))
    bucket_totals_df = bucketed_df.groupBy("band").agg(
        F.sum("negatives").alias("in_band")
    )
    bucket_totals_df = bucket_totals_df.withColumn(
        "below", F.sum("in_band").over(Window.orderBy("band")) - col("in_band")
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("band").orderBy(risk_col)
    )
    negatives_below = col("below") + cumulative_negatives - col("negatives") / 2
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    scores_df = (
        bucketed_df.join(bucket_totals_df, "band")
        .withColumn("pairs_won", negatives_below * col("positives"))
        .agg(
            coalesce(positives + negatives, lit(0)).alias("rows"),
            try_divide(F.sum("pairs_won"), positives.cast("double") * negatives).alias(
                "area_under_roc"
            ),
        )
    )
    return scores_df.first().asDict()
