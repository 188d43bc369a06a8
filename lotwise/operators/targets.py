"""Versioned yield targets. Each change adds a version with a later effective date; earlier versions are retained."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, explode, lead, lit, struct

from lotwise import plant
from lotwise.functions.dates import to_date_id
from lotwise.operators.dedupe import keep_last

TARGET_KEYS = ["stage", "dosage_form"]


def standard_targets(spark: SparkSession, effective_date: date) -> DataFrame:
    """Build a standard target version for each stage and each dosage form that passes through it."""
    stage_structs = (
        struct(
            lit(stage).alias("stage"),
            lit(percent).alias("percent"),
            lit(list(forms)).alias("forms"),
        )
        for stage, (percent, forms) in plant.STANDARD_TARGETS.items()
    )
    return spark.tvf.inline(array(*stage_structs)).select(
        "stage",
        explode("forms").alias("dosage_form"),
        col("percent").cast("decimal(5,2)").alias("target_yield_pct"),
        lit(effective_date).alias("effective_date"),
        lit("Standard target").alias("notes"),
    )


def latest_targets(targets: DataFrame) -> DataFrame:
    """Return the latest target per stage and dosage form, even if future-dated, with `target_yield` as a fraction."""
    latest = keep_last(targets.drop("notes"), TARGET_KEYS, order_by=["effective_date"])
    return latest.withColumn(
        "target_yield", (col("target_yield_pct") / 100).cast("decimal(6,4)")
    )


def targets_as_of(runs: DataFrame, targets: DataFrame) -> DataFrame:
    """As-of join each run to the target effective on its date and add `below_target`. Runs must have `dosage_form`.

    Each version is valid until the next one starts, so a run matches at most one and no ranking is needed.
    """
    valid_from = to_date_id("effective_date")
    validity_periods = targets.select(
        *(col(name).alias(f"target_{name}") for name in TARGET_KEYS),
        valid_from.alias("valid_from"),
        lead(valid_from)
        .over(Window.partitionBy(*TARGET_KEYS).orderBy("effective_date"))
        .alias("valid_until"),
        "target_id",
        "target_yield_pct",
    )
    join_conditions = [
        *(col(name) == col(f"target_{name}") for name in TARGET_KEYS),
        col("date_id") >= col("valid_from"),
        col("valid_until").isNull() | (col("date_id") < col("valid_until")),
    ]
    is_below_target = col("yield_pct") * 100 < col("target_yield_pct")
    joined = runs.join(validity_periods, join_conditions, "left")
    return joined.select(
        *runs.columns,
        "target_id",
        "target_yield_pct",
        is_below_target.alias("below_target"),
    )
