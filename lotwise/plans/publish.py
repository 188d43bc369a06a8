"""Running the seven analysis modules over one warehouse state, and publishing their tables together."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from lotwise import plant
from lotwise.reports import demand, lead_time, loss, machines, products, volume, yields
from lotwise.reports.captions import with_captions
from lotwise.reports.findings import management_findings
from lotwise.runtime.scratch import Scratch
from lotwise.runtime.session import run_concurrently
from lotwise.schemas import INT, LONG, TEXT, Table, schema_of
from lotwise.sources.snapshots import Snapshot
from lotwise.sources.tables import create_small_table
from lotwise.sources.warehouse import open_star
from lotwise.star import Star
from lotwise.summed_star import SummedStar

REPORT_MODULES = {
    1: (volume.monthly_batch_count, volume.quarterly_output, volume.output_by_form),
    2: (
        products.top_generics_by_output,
        products.top_generics_by_batches,
        products.yield_underperformers,
    ),
    3: (
        machines.machine_utilization,
        machines.machine_monthly_load,
        machines.machine_yield,
    ),
    4: (
        lead_time.lead_time_by_form,
        lead_time.lead_time_by_month,
        lead_time.slowest_generics,
        lead_time.sla_compliance,
    ),
    5: (
        yields.yield_by_stage,
        yields.yield_by_form_and_stage,
        yields.monthly_yield_trend,
        yields.below_target_rate,
    ),
    6: (
        loss.loss_by_stage,
        loss.loss_by_form,
        loss.top_generics_by_loss,
        loss.monthly_loss,
    ),
    7: (demand.seasonal_volume, demand.half_year_growth, demand.concentration_pareto),
}
# Published beside the reports, so that a reader can tell what is there.
CONTENTS = Table(
    "contents", schema_of(report=TEXT, module=INT, row_count=LONG), key=("report",)
)
# The reports that cover one year. The others cover all years.
_YEARLY_REPORTS = {
    volume.monthly_batch_count,
    products.top_generics_by_batches,
    machines.machine_monthly_load,
    yields.monthly_yield_trend,
    loss.monthly_loss,
    *REPORT_MODULES[7],
}


def publish_reports(
    spark: SparkSession,
    location: str,
    destination: str,
    year: int = plant.REPORT_YEAR,
    modules: Iterable[int] = tuple(REPORT_MODULES),
    short_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write one table per report of the given modules, replacing earlier editions; returns their row counts.

    If the warehouse keeps totals, the fact isn't read at all. Otherwise the reports of a module share its measures and
    subtotals. Read a table back with `read_published`. Given `short_names` of generics, even none, the tables get their
    captions for charts.
    """
    stored = open_star(spark, location)
    draft = Snapshot.open(spark, destination).begin()

    def publish(report: Callable[..., DataFrame], star: Star) -> int:
        rows = report(star, year=year) if report in _YEARLY_REPORTS else report(star)
        rows = rows if short_names is None else with_captions(rows, short_names)
        table = Table(report.__name__, rows.schema)
        draft.replace(table, rows)
        return sum(folder.rows for folder in draft.folders(table))

    def run_module(module: int) -> list[tuple[str, int, int]]:
        with Scratch(spark) as scratch:
            star = stored.keeping(scratch.keep)
            return [
                (report.__name__, module, publish(report, star))
                for report in REPORT_MODULES[module]
            ]

    published = run_concurrently(
        spark, (partial(run_module, module) for module in sorted(set(modules)))
    )
    listing = draft.upsert(
        CONTENTS,
        create_small_table(spark, chain.from_iterable(published), CONTENTS.schema),
    )
    draft.commit()
    return listing


def publish_findings(
    spark: SparkSession,
    location: str,
    destination: str,
    short_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the `management_findings` of one warehouse state under that name, replacing any earlier edition."""
    draft = Snapshot.open(spark, destination).begin()
    with Scratch(spark) as scratch:
        found = management_findings(
            SummedStar.of(open_star(spark, location), scratch), short_names
        ).repartition(1)
        written = draft.replace(
            Table(
                management_findings.__name__,
                found.schema,
                sort_by=("report", "subject"),
            ),
            found,
        )
    draft.commit()
    return written
