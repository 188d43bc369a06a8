"""A star schema backed by aggregate tables, so that the standard reports never scan the fact table."""

from collections.abc import Callable
from decimal import Decimal
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotwise import plant
from lotwise.functions.dates import in_year
from lotwise.operators import measures, totals
from lotwise.operators.totals import BATCH_TOTALS, RUN_TOTALS, TOTALS
from lotwise.runtime.scratch import Scratch
from lotwise.runtime.session import run_concurrently
from lotwise.schemas import Table
from lotwise.star import Star


def compute_totals(star: Star, table: Table) -> DataFrame:
    """Compute one of the TOTALS tables in a single pass over the fact table."""
    return (
        totals.compute_run_totals(star.fact, star.products)
        if table is RUN_TOTALS
        else totals.compute_batch_totals(star.batches)
    )


class SummedStar(Star):
    """A star that also reads the TOTALS tables. Queries they can't answer, such as a custom SLA, use the fact table."""

    @staticmethod
    def of(star: Star, scratch: Scratch) -> "SummedStar":
        """Return `star` with its aggregate tables. If none are stored, compute them in two passes over the fact table."""
        if isinstance(star, SummedStar):
            return star
        jobs = (partial(scratch.keep, compute_totals(star, table)) for table in TOTALS)
        materialized = dict(zip(TOTALS, run_concurrently(star.fact.sparkSession, jobs)))
        return SummedStar(
            lambda table: (
                materialized[table] if table in materialized else star.read(table)
            ),
            by_batch=star.by_batch,
        )

    def keeping(self, keep: Callable[[DataFrame], DataFrame]) -> Star:
        return self

    def _grain(self, table: Table, *grains: str) -> DataFrame:
        return self.read(table).filter(col("grain").isin(*grains))

    def _runs_by(self, grain: str, *keys: str) -> DataFrame:
        output_expr = (
            "if(with_output > 0, actual_output_units, NULL) AS actual_output_units"
        )
        measure_exprs = ("runs", "weighed", "yield_total", output_expr)
        return self._grain(RUN_TOTALS, grain).selectExpr(
            "stage", "date_id", *keys, *measure_exprs
        )

    @cached_property
    def _whole_batches(self) -> DataFrame:
        return self._grain(BATCH_TOTALS, totals.WHOLE_BATCH)

    @cached_property
    def product_runs(self) -> DataFrame:
        return self._runs_by(totals.BY_PRODUCT, "product_id")

    @cached_property
    def machine_runs(self) -> DataFrame:
        return self._runs_by(totals.BY_MACHINE, "machine_id")

    @cached_property
    def yields(self) -> DataFrame:
        return _runs_with_yield(self.machine_runs)

    @cached_property
    def _yields_by_form(self) -> DataFrame:
        return _runs_with_yield(
            self._runs_by(totals.BY_YIELD, "dosage_form", "yield_pct")
        )

    def _planned_batches(self, year: int | None) -> DataFrame:
        return measures.get_dated_runs(
            self._grain(BATCH_TOTALS, plant.DRY_BLENDING), year
        )

    def lead_time_totals(self, sla_days: int = plant.SLA_DAYS) -> DataFrame:
        if sla_days != plant.SLA_DAYS:
            return super().lead_time_totals(sla_days)
        stage_totals = self._grain(BATCH_TOTALS, *plant.FINISHING_STAGES).join(
            self.products, "product_id"
        )
        return measures.get_dated_runs(
            stage_totals.filter("grain = final_stage AND timed > 0")
        )

    def final_yields(self, threshold: Decimal) -> DataFrame:
        if threshold != plant.LOW_YIELD:
            return super().final_yields(threshold)
        started_batches = self._whole_batches.filter("with_runs > 0").withColumn(
            "batches", col("with_runs")
        )
        return started_batches.join(self.products, "product_id")

    @cached_property
    def loss_totals(self) -> DataFrame:
        return self._whole_batches.filter("with_total_loss > 0").selectExpr(
            "product_id",
            "if(has_blending_yield, date_id, NULL) AS dry_blending_date_id",
            *(
                f"if(with_{loss} > 0, {loss}, NULL) AS {loss}"
                for loss in totals.LOSS_MEASURES
            ),
        )

    def losses_blended_in(self, year: int) -> DataFrame:
        return self.loss_totals.filter(in_year("dry_blending_date_id", year))


def _runs_with_yield(runs: DataFrame) -> DataFrame:
    return (
        measures.filter_runs_by_stage(runs, *plant.YIELD_STAGES)
        .filter("weighed > 0")
        .withColumn("runs", col("weighed"))
    )
