"""Incrementally maintained aggregate tables for the standard reports.

Every measure is a count or an exact sum that is additive across batches. A load therefore updates the totals by adding
the new totals of the changed batches and subtracting their old totals. The tables grow with the number of products,
machines and months, but not batches. Machine names and yield targets can change without a load, so the reports join
them at query time. As in all reports, key uniqueness and referential integrity are assumed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    grouping,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from lotwise import plant
from lotwise.functions.dates import date_id_to_date
from lotwise.operators import measures
from lotwise.operators.rows import union_all
from lotwise.schemas import FACT, BOOLEAN, INT, LONG, TEXT, Table, schema_of

BY_PRODUCT = "product"
BY_MACHINE = "machine"
BY_YIELD = "yield"
WHOLE_BATCH = "batch"

LOSS_MEASURES = (*measures.LOSS_COLUMNS, "total_loss")
_YIELD_TOTAL_TYPE = DecimalType(28, 4)
_RUN_GRAINS = {
    BY_PRODUCT: ["stage", "date_id", "product_id"],
    BY_MACHINE: ["stage", "date_id", "machine_id"],
    BY_YIELD: ["stage", "dosage_form", "yield_pct"],
}


def _define_totals_table(
    name: str, keys: dict[str, DataType], **measure_types: DataType
) -> Table:
    """Define an aggregate table. The first measure must be the group's row count; `date_id` is the month start."""
    return Table(
        name,
        schema_of(grain=TEXT, **keys, **measure_types),
        key=("grain", *keys),
        partition_by=("grain",),
    )


# Each fact row is counted once in each of the three _RUN_GRAINS.
RUN_TOTALS = _define_totals_table(
    "run_totals",
    dict(stage=TEXT, date_id=INT, product_id=LONG, machine_id=LONG, dosage_form=TEXT)
    | {"yield_pct": FACT.schema["yield_pct"].dataType},
    runs=LONG,
    weighed=LONG,
    yield_total=_YIELD_TOTAL_TYPE,
    with_output=LONG,
    actual_output_units=LONG,
)
# Each job order is counted in its blending month. The WHOLE_BATCH grain uses the job order's product; each stage grain
# uses the product on that stage's row and the lead time to that stage. Only WHOLE_BATCH has outcome and loss measures.
BATCH_TOTALS = _define_totals_table(
    "batch_totals",
    dict(date_id=INT, product_id=LONG, has_blending_yield=BOOLEAN),
    **dict.fromkeys(("batches", "batch_size", "timed", "lead_days", "on_time"), LONG),
    **dict.fromkeys(("with_runs", "output_units", "weighed", "low_yields"), LONG),
    yield_total=_YIELD_TOTAL_TYPE,
    **dict.fromkeys(LOSS_MEASURES, DecimalType(38, 12)),
    **{f"with_{loss}": LONG for loss in LOSS_MEASURES},
)
TOTALS = (RUN_TOTALS, BATCH_TOTALS)


def _measure_columns(table: Table) -> list[str]:
    return [name for name in table.schema.names if name not in table.key]


def _sum_measures(table: Table) -> list[Column]:
    measure_types = {
        name: table.schema[name].dataType.simpleString()
        for name in _measure_columns(table)
    }
    return [
        expr(f"CAST(coalesce(sum({name}), 0) AS {sql_type}) AS {name}")
        for name, sql_type in measure_types.items()
    ]


def _first_of_month(date_id: str) -> Column:
    return expr(f"{date_id} - {date_id} % 100 + 1")


def compute_run_totals(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate fact rows into RUN_TOTALS in a single pass, shuffling only partial sums."""
    runs = measures.with_run_measures(fact).join(
        products.select("product_id", "dosage_form"), "product_id", "left"
    )
    runs = runs.withColumns(
        {
            "date_id": _first_of_month("date_id"),
            "with_output": expr("int(actual_output_units IS NOT NULL)"),
        }
    )
    grain = coalesce(
        *(when(grouping(keys[-1]) == 0, name) for name, keys in _RUN_GRAINS.items())
    )
    grouped = runs.groupingSets(list(_RUN_GRAINS.values()), *RUN_TOTALS.key[1:])
    return grouped.agg(grain.alias("grain"), *_sum_measures(RUN_TOTALS)).selectExpr(
        *RUN_TOTALS.schema.names
    )


def compute_batch_totals(batches: DataFrame) -> DataFrame:
    """Aggregate `batch_outcomes` rows into BATCH_TOTALS, using the plant's lead time SLA and low-yield threshold."""
    grain_structs = [
        f"struct('{WHOLE_BATCH}' AS grain, product_id AS counted_under, final_date_id AS until)"
    ]
    grain_structs += [
        f"struct('{stage}' AS grain, {stage}_product_id AS counted_under, {stage}_date_id AS until)"
        for stage in plant.YIELD_STAGES
    ]
    outcome_columns = {
        "has_blending_yield": isnotnull("dry_blending_yield"),
        "with_runs": col("has_runs").cast("int"),
        "output_units": col("final_output_units"),
        **measures.final_yield_measures(plant.LOW_YIELD),
        **{loss: col(loss) for loss in LOSS_MEASURES},
        **{f"with_{loss}": isnotnull(loss).cast("int") for loss in LOSS_MEASURES},
    }
    lead_days = datediff(
        date_id_to_date("until"), date_id_to_date("dry_blending_date_id")
    )
    grain_rows = batches.selectExpr(
        "*", f"inline(array({', '.join(grain_structs)}))"
    ).withColumns(
        {
            "date_id": _first_of_month("dry_blending_date_id"),
            "product_id": col("counted_under"),
            "batches": lit(1),
        }
        | measures.lead_time_measures(lead_days, plant.SLA_DAYS)
        | {
            name: when(col("grain") == WHOLE_BATCH, value)
            for name, value in outcome_columns.items()
        }
    )
    return (
        grain_rows.filter("product_id IS NOT NULL")
        .groupBy(*BATCH_TOTALS.key)
        .agg(*_sum_measures(BATCH_TOTALS))
    )


def apply_totals_delta(
    table: Table, stored: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Return the stored totals plus `added` minus `removed`, dropping groups whose row count is zero."""
    measure_columns = _measure_columns(table)
    negated = removed.selectExpr(
        *table.key, *(f"-{name} AS {name}" for name in measure_columns)
    )
    return (
        union_all([stored, added, negated])
        .groupBy(*table.key)
        .agg(*_sum_measures(table))
        .filter(f"{measure_columns[0]} <> 0")
    )
