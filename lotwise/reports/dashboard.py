"""Tables for the management dashboard."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    grouping_id,
    inline,
    lit,
    row_number,
    when,
)

from lotwise import plant
from lotwise.functions.dates import format_month
from lotwise.functions.ratios import mean_yield, yield_sum
from lotwise.functions.routes import at_stage
from lotwise.operators.measures import get_dated_runs
from lotwise.operators.rows import any_of
from lotwise.reports.loss import whole_units
from lotwise.reports.ordering import form_order
from lotwise.star import Star

ALL = "ALL"
NO_MACHINE = "(none)"

# The bit that each dimension sets in `rollup_level` when it is rolled up.
_STAGE_BIT = 2
_DIMENSION_BITS = {"month_id": 8, "form_number": 4, "machine_id": 1}
_LEVELS_ACROSS_STAGES = [level for level in range(16) if level & _STAGE_BIT]
_EARLIER_RUN_DIFF_COLUMNS = [f"against_{stage}" for stage in plant.STAGES[:-1]]


def _diff_mask_sql(stage: str, other_stage: str) -> str:
    """Build SQL for a bitmask of the dimensions that differ from a pivoted batch's earlier run (null if there is none)."""
    if plant.STAGES.index(other_stage) >= plant.STAGES.index(stage):
        return "NULL"
    mask_sql = " + ".join(
        f"if({stage}_{name} <=> {other_stage}_{name}, 0, {bit})"
        for name, bit in _DIMENSION_BITS.items()
    )
    return f"if({other_stage}_month_id IS NULL, NULL, {mask_sql})"


def _with_diff_masks(runs: DataFrame) -> DataFrame:
    """Add a `_diff_mask_sql` bitmask to each run for every earlier run in its batch. Shuffles only one row per batch."""
    fields = [*_DIMENSION_BITS, "actual_output_units", "yield_pct"]
    batches = runs.groupBy("jo_id").agg(
        *(
            at_stage(stage, name).alias(f"{stage}_{name}")
            for stage in plant.STAGES
            for name in fields
        )
    )

    def build_run_struct(stage: str) -> Column:
        fields_sql = ", ".join(f"{stage}_{name} AS {name}" for name in fields)
        masks_sql = ", ".join(
            f"{_diff_mask_sql(stage, other_stage)} AS {name}"
            for other_stage, name in zip(plant.STAGES, _EARLIER_RUN_DIFF_COLUMNS)
        )
        return F.expr(f"struct('{stage}' AS stage, {fields_sql}, {masks_sql})")

    return batches.select(inline(array(*map(build_run_struct, plant.STAGES)))).dropna(
        subset="month_id"
    )


def _is_first_of_batch(level: int) -> Column:
    """Return whether a run is the first of its batch within its group at the given rollup level."""
    return ~any_of(
        F.expr(f"({mask_column} & ~{level}) = 0")
        for mask_column in _EARLIER_RUN_DIFF_COLUMNS
    )


def dashboard_cube(star: Star) -> DataFrame:
    """Build a cube of runs, job orders, output and mean yield over month, dosage form, stage and machine.

    Distinct job order counts are not additive, and a naive count-distinct cube would shuffle sixteen copies of the
    fact table. Counts of each batch's first run in a group are additive, so the fact table is pre-aggregated to the
    finest grain before cubing. Within a single stage, each run belongs to a different job order.
    """
    machines = star.machines.filter(col("machine_name") != NO_MACHINE).select(
        "machine_id", "machine_name"
    )
    named_machines = machines.select("machine_id", lit(True).alias("is_named"))
    runs = (
        get_dated_runs(star.fact)
        .join(
            star.products.withColumn("form_number", form_order().cast("int")),
            "product_id",
        )
        .join(named_machines, "machine_id", "left")
        .withColumn("machine_id", when(col("is_named"), col("machine_id")))
    )
    measures = {
        "stage_runs": count("*"),
        "output_units": F.sum("actual_output_units"),
        "yield_total": yield_sum(col("yield_pct")),
        "yield_count": count("yield_pct"),
        **{
            f"batches_{level}": count_if(_is_first_of_batch(level))
            for level in _LEVELS_ACROSS_STAGES
        },
    }
    pre_aggregated = (
        _with_diff_masks(runs)
        .groupBy("stage", *_DIMENSION_BITS)
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )
    labels = {
        "month": format_month("month_id"),
        "dosage_form": element_at(lit(list(plant.DOSAGE_FORMS)), col("form_number")),
        "stage": col("stage"),
        "machine_name": coalesce("machine_name", lit(NO_MACHINE)),
    }
    cube = (
        pre_aggregated.join(machines, "machine_id", "left")
        .withColumns(labels)
        .cube(*labels)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    batch_counts = (
        when(col("rollup_level") == level, col(f"batches_{level}"))
        for level in _LEVELS_ACROSS_STAGES
    )
    return cube.select(
        "rollup_level",
        *(coalesce(name, lit(ALL)).alias(name) for name in labels),
        "stage_runs",
        coalesce(*batch_counts, "stage_runs").alias("job_orders"),
        "output_units",
        mean_yield(col("yield_total"), col("yield_count")).alias("avg_yield"),
    )


def generic_risk_scorecard(
    star: Star,
    yield_threshold: Decimal = plant.LOW_YIELD,
    sla_days: int = plant.SLA_DAYS,
    top_n: int = 15,
) -> DataFrame:
    """Return volume, low-yield batch count, late batch count and loss for each generic.

    `combined_risk` flags generics in the `top_n` by loss that also have a low yield in more than half their batches.
    The unpartitioned ranking window sorts only one row per generic in the product dimension.
    """
    generic_metrics = star.batches.groupBy("generic_name").agg(
        count("*").alias("batch_count"),
        F.sum("batch_size").alias("planned_units"),
        count_if(col("final_yield") < yield_threshold).alias("low_yield_count"),
        count_if(col("lead_time_days") > sla_days).alias("late_count"),
        coalesce(whole_units("total_loss"), lit(0)).alias("total_loss_units"),
    )
    loss_window = Window.orderBy(desc("total_loss_units"), "generic_name")
    is_at_risk = (col("loss_rank") <= top_n) & (
        col("low_yield_count") * 2 > col("batch_count")
    )
    ranked = generic_metrics.withColumn("loss_rank", row_number().over(loss_window))
    return ranked.withColumn("combined_risk", is_at_risk).orderBy("loss_rank")
