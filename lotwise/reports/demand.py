"""Demand reports derived from production: seasonality, growth and concentration. Volume is in planned units."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from lotwise import plant
from lotwise.functions.dates import month_labels
from lotwise.functions.labels import truncate_label
from lotwise.functions.ratios import rounded_percent
from lotwise.operators.measures import get_blending_runs
from lotwise.reports.ordering import form_order, top_generics
from lotwise.star import Star


def planned_units(star: Star, keys: list[str], year: int | None = None) -> DataFrame:
    """Return planned `total_units` by `month_id`, generic or form for batches blended in `year` (all years if None)."""
    return (
        star.planned(year).groupBy(*keys).agg(F.sum("batch_size").alias("total_units"))
    )


def seasonal_volume(star: Star, year: int = plant.REPORT_YEAR) -> DataFrame:
    """Return planned units by blending month and dosage form."""
    monthly_totals = planned_units(star, ["month_id", "dosage_form"], year)
    return monthly_totals.select(
        *month_labels("month_id"), "dosage_form", "total_units"
    ).orderBy("month", form_order())


def half_year_growth(
    star: Star, year: int = plant.REPORT_YEAR, min_batches: int = 10, n: int = 15
) -> DataFrame:
    """Return the generics with the highest batch count growth from the first half of the year to the second.

    Generics with no first-half batches have a null growth percentage and sort first.
    """
    h1_batches = expr("sum(if(month_id % 100 <= 6, runs, 0))")
    total_batches = F.sum("runs")
    half_year_counts = (
        get_blending_runs(star.product_runs, year)
        .join(star.products, "product_id")
        .groupBy("generic_name")
        .agg(
            h1_batches.alias("h1_batches"),
            (total_batches - h1_batches).alias("h2_batches"),
            total_batches.alias("total_batches"),
        )
        .filter(col("total_batches") >= min_batches)
    )
    growth = col("h2_batches") - col("h1_batches")
    with_growth = half_year_counts.withColumns(
        {"growth": growth, "growth_pct": rounded_percent(growth, col("h1_batches"), 1)}
    )
    return top_generics(with_growth, "growth_pct", n).withColumn(
        "generic_short", truncate_label(col("generic_name"))
    )


def pareto(totals: DataFrame, n: int | None) -> DataFrame:
    """Return the top `n` `generic_name` rows by `total_units`, with rank, share and cumulative share of all units.

    The cumulative sum depends only on the top rows, so it is computed after the limit.
    """
    units = col("total_units")
    grand_total = col("all_units")
    cumulative_window = Window.orderBy(units.desc(), "generic_name").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    top_rows = top_generics(totals, "total_units", n).withColumn(
        "all_units", totals.agg(F.sum(units)).scalar()
    )
    return top_rows.withColumns(
        {
            "units_so_far": F.sum(units).over(cumulative_window),
            "rank": row_number().over(cumulative_window),
        }
    ).select(
        *totals.columns,
        rounded_percent(units, grand_total, 2).alias("pct_of_total"),
        rounded_percent(col("units_so_far"), grand_total, 2).alias("cumulative_pct"),
        "rank",
    )


def concentration_pareto(
    star: Star, year: int = plant.REPORT_YEAR, n: int | None = 20
) -> DataFrame:
    """Return the top generics' share of the year's planned volume."""
    top_rows = pareto(planned_units(star, ["generic_name"], year), n)
    return top_rows.withColumn(
        "generic_short", truncate_label(col("generic_name"), 35)
    ).orderBy("rank")
