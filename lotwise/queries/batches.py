"""Batch and stage run metrics, and their yield targets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwise import plant
from lotwise.functions.dates import date_id_to_date
from lotwise.operators import targets
from lotwise.operators.measures import LOSS_COLUMNS
from lotwise.operators.stages import pivot_stages
from lotwise.sources.warehouse import open_star


def pivot_batch_stages(spark: SparkSession, location: str) -> DataFrame:
    """Pivot to one row per batch, with columns for each stage's date, yield and output."""

    def get_stage_columns(stage: str) -> list[Column | str]:
        unit_columns = [f"{stage}_units"] if stage in plant.FINISHING_STAGES else []
        return [
            date_id_to_date(f"{stage}_date_id").alias(f"{stage}_date"),
            f"{stage}_yield",
            *unit_columns,
        ]

    batches_df = pivot_stages(open_star(spark, location).by_batch.fact)
    return batches_df.select(
        "jo_id",
        *(
            column
            for stage in plant.YIELD_STAGES
            for column in get_stage_columns(stage)
        ),
    )


def batch_final_output(spark: SparkSession, location: str) -> DataFrame:
    """Return each job order's finished units, yield and date from the final stage for its dosage form."""
    batches_df = open_star(spark, location).batches.withColumn(
        "final_date", date_id_to_date("final_date_id")
    )
    return batches_df.select(
        "jo_id",
        "dosage_form",
        "final_stage",
        "final_output_units",
        "final_yield",
        "final_date",
    )


def batch_lead_time(spark: SparkSession, location: str) -> DataFrame:
    """Return each batch's lead time in calendar days from blending to its final stage."""
    lead_times_df = open_star(spark, location).lead_times
    return lead_times_df.select(
        "fact_id", "jo_id", "dosage_form", "start_date", "end_date", "lead_time_days"
    )


def batch_stage_loss(spark: SparkSession, location: str) -> DataFrame:
    """Return the units lost per batch and stage, applying stage yields cumulatively."""
    loss_columns = (col(name).cast("double") for name in (*LOSS_COLUMNS, "total_loss"))
    return open_star(spark, location).losses.select("jo_id", *loss_columns)


def latest_targets(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest yield target for each stage and dosage form, as a fraction."""
    latest_df = targets.latest_targets(open_star(spark, location).targets)
    return latest_df.select(
        *targets.TARGET_KEYS, "target_id", "effective_date", "target_yield"
    )


def targets_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Join each stage run to the yield target effective on its date, and flag runs below target."""
    star = open_star(spark, location)
    df = targets.targets_as_of(
        star.fact.join(star.products, "product_id", "left"), star.targets
    )
    return df.select(
        "fact_id",
        *targets.TARGET_KEYS,
        "yield_pct",
        "target_id",
        "target_yield_pct",
        "below_target",
    )
