"""Per-batch measures shared by the reports: final output, lead time and material loss."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, isnotnull, lit, when

from lotwise import plant
from lotwise.functions.dates import date_id_to_date, in_year, date_id_to_month_id
from lotwise.functions.ratios import summable_yield
from lotwise.functions.routes import at_final_stage
from lotwise.operators.stages import pivot_stages

LOSS_COLUMNS = tuple(f"{stage}_loss" for stage in plant.YIELD_STAGES)

_BATCH_SIZE_SQL = "CAST(batch_size AS DECIMAL(12, 0))"
# For each stage, the upstream stages whose yields reduce its input quantity.
_UPSTREAM_STAGES = {
    plant.DRY_BLENDING: (),
    plant.COMPRESSION: (plant.DRY_BLENDING,),
    plant.COATING: (plant.DRY_BLENDING, plant.COMPRESSION),
    plant.ENCAPSULATION: (plant.DRY_BLENDING,),
}


def filter_runs_by_stage(fact: DataFrame, *stages: str) -> DataFrame:
    """Filter fact rows to the given stages. Warehouse reads prune the partitions of other stages."""
    return fact.filter(col("stage").isin(*stages))


def get_dated_runs(fact: DataFrame, year: int | None = None) -> DataFrame:
    """Return fact rows with a non-null date, optionally limited to `year`, and add `month_id`."""
    dated_runs = fact.filter(
        isnotnull("date_id") if year is None else in_year("date_id", year)
    )
    return dated_runs.withColumn("month_id", date_id_to_month_id("date_id"))


def get_runs_with_yield(fact: DataFrame) -> DataFrame:
    """Return fact rows with a non-null yield, excluding granulation, which has no yield of its own."""
    return filter_runs_by_stage(fact, *plant.YIELD_STAGES).filter(
        "yield_pct IS NOT NULL"
    )


def with_run_measures(fact: DataFrame) -> DataFrame:
    """Add the additive measures `runs`, `weighed` (1 if the run has a yield) and `yield_total` to each fact row."""
    return fact.withColumns({"runs": lit(1)} | _yield_measures("yield_pct"))


def _yield_measures(column: str) -> dict[str, Column]:
    return {
        "weighed": expr(f"if({column} IS NOT NULL, 1, 0)"),
        "yield_total": summable_yield(col(column)),
    }


def final_yield_measures(threshold: Decimal) -> dict[str, Column]:
    """Build the additive measures `weighed`, `yield_total` and `low_yields` from a batch's final-stage yield."""
    return _yield_measures("final_yield") | {
        "low_yields": when(col("final_yield") < threshold, 1).otherwise(0)
    }


def lead_time_measures(lead_days: Column, sla_days: int) -> dict[str, Column]:
    """Build the additive measures `timed`, `lead_days` and `on_time` from a batch's lead time."""
    return {
        "timed": lead_days.isNotNull().cast("int"),
        "lead_days": lead_days,
        "on_time": (lead_days <= sla_days).cast("int"),
    }


def get_blending_runs(fact: DataFrame, year: int | None = None) -> DataFrame:
    """Return the blending rows of `get_dated_runs`. Each batch is blended once, so these count and date batches."""
    return get_dated_runs(filter_runs_by_stage(fact, plant.DRY_BLENDING), year)


def get_planned_batches(
    fact: DataFrame, job_orders: DataFrame, year: int | None = None
) -> DataFrame:
    """Return `get_blending_runs` with `batch_size` from the job order, since early fact rows are missing it."""
    return (
        get_blending_runs(fact, year)
        .drop("batch_size")
        .join(job_orders.select("jo_id", "batch_size"), "jo_id")
    )


def final_runs(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return the fact rows at their product's `final_stage`, joined with the product columns."""
    return (
        filter_runs_by_stage(fact, *plant.FINISHING_STAGES)
        .join(products, "product_id")
        .filter("stage = final_stage")
    )


def batch_lead_time(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute calendar days from blending to each final-stage run, excluding batches missing either date."""
    start_runs = get_blending_runs(fact).selectExpr("jo_id", "date_id AS start_date_id")
    end_runs = final_runs(fact, products).filter("date_id IS NOT NULL")
    start_date = date_id_to_date("start_date_id")
    end_date = date_id_to_date("date_id")
    return end_runs.join(start_runs, "jo_id").select(
        *("fact_id", "jo_id", "machine_id", "generic_name", "dosage_form"),
        date_id_to_month_id("start_date_id").alias("month_id"),
        start_date.alias("start_date"),
        end_date.alias("end_date"),
        datediff(end_date, start_date).alias("lead_time_days"),
    )


def _upstream_yield_sql(stage: str) -> str:
    """Build SQL for the product of a stage's upstream yields on a pivoted batch. Null yields count as 1."""
    return (
        " * ".join(
            f"coalesce({upstream}_yield, 1.0)" for upstream in _UPSTREAM_STAGES[stage]
        )
        or "1.0"
    )


def stage_input_sql(stage: str) -> str:
    """Build SQL for a stage's exact input units. Requires a pivoted batch with `batch_size`."""
    return f"{_BATCH_SIZE_SQL} * ({_upstream_yield_sql(stage)})"


def _loss_expressions() -> dict[str, Column]:
    """Build exact decimal expressions for the LOSS_COLUMNS and `total_loss` of a pivoted batch.

    A stage's loss is its input times (1 - yield), or null if the yield is missing. A yield above 1 gives a
    negative loss.
    """
    loss_fractions = [
        f"(1.0 - {stage}_yield) * {_upstream_yield_sql(stage)}"
        for stage in plant.YIELD_STAGES
    ]
    has_yield = " OR ".join(
        f"{stage}_yield IS NOT NULL" for stage in plant.YIELD_STAGES
    )
    total_fraction = " + ".join(
        f"coalesce({fraction}, 0.0)" for fraction in loss_fractions
    )
    stage_losses = {
        name: expr(f"{_BATCH_SIZE_SQL} * ({fraction})")
        for name, fraction in zip(LOSS_COLUMNS, loss_fractions)
    }
    return stage_losses | {
        "total_loss": expr(
            f"if({has_yield}, {_BATCH_SIZE_SQL} * ({total_fraction}), NULL)"
        )
    }


def _select_losses(batches: DataFrame) -> DataFrame:
    losses = batches.withColumns(_loss_expressions())
    return losses.select(
        "jo_id", "product_id", "dry_blending_date_id", *LOSS_COLUMNS, "total_loss"
    )


def batch_stage_loss(fact: DataFrame, job_orders: DataFrame) -> DataFrame:
    """Compute unrounded per-stage and total unit losses for every job order that has a yield."""
    return _select_losses(
        pivot_stages(get_runs_with_yield(fact)).join(job_orders, "jo_id")
    )


def stage_loss_for_blending_year(
    fact: DataFrame, job_orders: DataFrame, year: int
) -> DataFrame:
    """Compute `batch_stage_loss` for batches with a blending yield dated in `year`, regardless of later stage dates.

    Only that year's blending rows are read. Later stages and job orders are each joined directly to those rows, so
    Spark can filter them before the shuffle, using a broadcast or a Bloom filter of the year's ids.
    """
    blending_runs = get_blending_runs(get_runs_with_yield(fact), year).selectExpr(
        "jo_id", "date_id AS dry_blending_date_id", "yield_pct AS dry_blending_yield"
    )
    finishing_runs = get_runs_with_yield(
        filter_runs_by_stage(fact, *plant.FINISHING_STAGES)
    ).join(blending_runs, "jo_id", "left_semi")
    finishing_yields = pivot_stages(finishing_runs).select(
        "jo_id", *(f"{stage}_yield" for stage in plant.FINISHING_STAGES)
    )
    return _select_losses(
        blending_runs.join(job_orders, "jo_id").join(finishing_yields, "jo_id", "left")
    )


def batch_outcomes(
    fact: DataFrame, job_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return every job order with its product, pivoted stage measures, losses and final-stage results.

    Results always come from the final stage of the dosage form's route, even for a product exempt from coating;
    there is no fallback stage. `has_runs` is true if the job order has any fact row, and null otherwise.
    """
    pivoted = pivot_stages(fact).withColumn("has_runs", lit(True))
    final_stage_columns = {
        "final_output_units": at_final_stage("units"),
        "final_yield": at_final_stage("yield"),
        "final_date_id": at_final_stage("date_id"),
    }
    return (
        job_orders.join(pivoted, "jo_id", "left")
        .join(products, "product_id")
        .withColumns(final_stage_columns | _loss_expressions())
        .withColumn(
            "lead_time_days",
            datediff(
                date_id_to_date("final_date_id"),
                date_id_to_date("dry_blending_date_id"),
            ),
        )
    )
