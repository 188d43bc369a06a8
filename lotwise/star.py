"""Reporting view of the star schema."""

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lotwise import plant, schemas
from lotwise.functions.dates import in_year, date_id_to_quarter
from lotwise.functions.routes import final_stage
from lotwise.operators import measures
from lotwise.operators.targets import TARGET_KEYS, latest_targets

# Dropped from the dimensions to avoid name collisions with the fact table's columns.
_AUDIT_COLUMNS = ("created_at", *schemas.LINEAGE)


class Star:
    """A snapshot of the warehouse tables, plus the per-batch measures shared by many reports.

    Tables are loaded lazily, so a report only lists files for the tables it reads. Lead times and losses each shuffle
    the fact table; pass a `keep` function such as `Scratch.keep` to materialize them once for all later reports.
    This also pre-aggregates output, yields and planned units, so those reports read small subtotals instead of the fact.
    `by_batch` is an optional copy of the same snapshot in which each batch's rows are co-located.
    """

    def __init__(
        self,
        read_table: Callable[[schemas.Table], DataFrame],
        keep: Callable[[DataFrame], DataFrame] | None = None,
        by_batch: "Star | None" = None,
    ):
        self.read = cache(read_table)
        self.by_batch = by_batch or self
        self._keeps_measures = keep is not None
        self._keep = keep or (lambda df: df)
        self._planned: dict[int | None, DataFrame] = {}

    def keeping(self, keep: Callable[[DataFrame], DataFrame]) -> "Star":
        """Return a view of the same snapshot that materializes shared measures with `keep`, for reuse across reports."""
        return Star(self.read, keep, self.by_batch)

    def _subtotals(
        self, df: DataFrame, keys: Sequence[str], measure_columns: Sequence[str]
    ) -> DataFrame:
        """Sum the measures by `keys` and materialize the result. Without `keep`, return the rows unaggregated."""
        if not self._keeps_measures:
            return df.select(*keys, *measure_columns)
        return self._keep(
            df.groupBy(*keys).agg(
                *(F.sum(name).alias(name) for name in measure_columns)
            )
        )

    @cached_property
    def fact(self) -> DataFrame:
        """One row per job order and stage, whether or not the stage ran."""
        return self.read(schemas.FACT)

    @cached_property
    def job_orders(self) -> DataFrame:
        """One row per batch. The only dimension that grows with the fact table."""
        return self.read(schemas.JOB_ORDERS).drop(*_AUDIT_COLUMNS)

    @cached_property
    def products(self) -> DataFrame:
        """One row per product name, generic and dosage form, with the `final_stage` of the form's route."""
        products = self.read(schemas.PRODUCTS).drop(*_AUDIT_COLUMNS)
        return products.withColumn("final_stage", final_stage(col("dosage_form")))

    @cached_property
    def machines(self) -> DataFrame:
        """One row per machine, with `stage` renamed to `machine_stage` to distinguish it from the fact column."""
        return (
            self.read(schemas.MACHINES)
            .drop(*_AUDIT_COLUMNS)
            .withColumnRenamed("stage", "machine_stage")
        )

    @cached_property
    def targets(self) -> DataFrame:
        """All versions of the yield target for each stage and dosage form."""
        return self.read(schemas.TARGETS)

    @cached_property
    def final_runs(self) -> DataFrame:
        """Fact rows at the final stage of their product's route."""
        return measures.final_runs(self.fact, self.products)

    @cached_property
    def runs(self) -> DataFrame:
        """Fact rows with the columns added by `with_run_measures`."""
        return measures.with_run_measures(self.fact)

    @cached_property
    def product_runs(self) -> DataFrame:
        """Subtotals of `runs` and their output, by stage, `product_id` and month (represented by `date_id`)."""
        return self.runs

    @cached_property
    def machine_runs(self) -> DataFrame:
        """Like `product_runs`, but by `machine_id` instead of `product_id`."""
        return self.runs

    @cached_property
    def finished(self) -> DataFrame:
        """Final-stage `product_runs` with non-null output, joined to the product dimension."""
        return measures.final_runs(self.product_runs, self.products).filter(
            "actual_output_units IS NOT NULL"
        )

    @cached_property
    def output(self) -> DataFrame:
        """Subtotals of finished units, by generic, dosage form and `quarter` (null for undated output)."""
        finished_runs = self.finished.withColumn(
            "quarter", date_id_to_quarter("date_id")
        )
        return self._subtotals(
            finished_runs,
            ["generic_name", "dosage_form", "quarter"],
            ["actual_output_units"],
        )

    def _planned_batches(self, year: int | None) -> DataFrame:
        return measures.get_planned_batches(self.fact, self.job_orders, year)

    def planned(self, year: int | None) -> DataFrame:
        """Return subtotals of `batch_size` blended in `year` (all years if None), by generic, form and `month_id`."""
        if year not in self._planned:
            batches = self._planned_batches(year).join(self.products, "product_id")
            self._planned[year] = self._subtotals(
                batches, ["generic_name", "dosage_form", "month_id"], ["batch_size"]
            )
        return self._planned[year]

    @cached_property
    def yields(self) -> DataFrame:
        """Subtotals of `runs` and `yield_total` for runs with a yield, by stage and month (represented by `date_id`)."""
        return (
            self.form_yields
            if self._keeps_measures
            else measures.get_runs_with_yield(self.runs)
        )

    @cached_property
    def _yields_by_form(self) -> DataFrame:
        return measures.get_runs_with_yield(self.runs).join(
            self.products, "product_id", "left"
        )

    @cached_property
    def form_yields(self) -> DataFrame:
        """`yields` by stage, dosage form and latest `target_yield` (if any), with a count of runs `below_target`."""
        with_targets = self._yields_by_form.join(
            latest_targets(self.targets), TARGET_KEYS, "left"
        )
        with_targets = with_targets.withColumn(
            "below_target", expr("if(yield_pct < target_yield, runs, 0)")
        )
        keys = ["stage", "date_id", "dosage_form", "target_yield"]
        return self._subtotals(
            with_targets, keys, ["runs", "yield_total", "below_target"]
        )

    @cached_property
    def lead_times(self) -> DataFrame:
        """Days from blending to the final stage, for every batch that has both dates."""
        return self._keep(measures.batch_lead_time(self.by_batch.fact, self.products))

    def lead_time_totals(self, sla_days: int = plant.SLA_DAYS) -> DataFrame:
        """Return subtotals of `lead_time_measures` for the given SLA, by generic, dosage form and `month_id`."""
        return self.lead_times.withColumns(
            measures.lead_time_measures(col("lead_time_days"), sla_days)
        )

    @cached_property
    def losses(self) -> DataFrame:
        """Units lost at each stage, for every batch that has a yield."""
        return self._keep(
            measures.batch_stage_loss(self.by_batch.fact, self.by_batch.job_orders)
        )

    @cached_property
    def loss_totals(self) -> DataFrame:
        """Subtotals of `losses`, by `product_id` and month (represented by `dry_blending_date_id`)."""
        return self.losses

    def losses_blended_in(self, year: int) -> DataFrame:
        """Return `loss_totals` for batches with a blending yield dated in `year`."""
        if self._keeps_measures:
            return self.losses.filter(in_year("dry_blending_date_id", year))
        return measures.stage_loss_for_blending_year(self.fact, self.job_orders, year)

    @cached_property
    def batches(self) -> DataFrame:
        """One row per job order, with its product, pivoted stage columns, losses and final result."""
        return measures.batch_outcomes(
            self.by_batch.fact, self.by_batch.job_orders, self.products
        )

    def final_yields(self, threshold: Decimal) -> DataFrame:
        """Return subtotals of `batches` and `final_yield_measures` for batches with fact rows, by generic and form."""
        measure_columns = {"batches": lit(1)} | measures.final_yield_measures(threshold)
        return self.batches.filter("has_runs").withColumns(measure_columns)
