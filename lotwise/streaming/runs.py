"""Streaming jobs over incoming fact rows: yield alerts and lead-time SLA breaches.

Each fact row is assumed to arrive once. Machines and products come from the warehouse snapshot the stream started with.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lotwise import plant
from lotwise.functions.dates import date_id_to_date, format_month
from lotwise.functions.ratios import mean_yield, yield_sum
from lotwise.functions.routes import at_final_stage, at_stage
from lotwise.operators.measures import (
    get_dated_runs,
    filter_runs_by_stage,
    get_runs_with_yield,
)
from lotwise.schemas import (
    DATE,
    DOUBLE,
    FACT,
    BOOLEAN,
    INT,
    LONG,
    TEXT,
    Table,
    schema_of,
)
from lotwise.star import Star
from lotwise.streaming.sink import (
    AVAILABLE_NOW,
    Pace,
    start_upsert_stream,
    read_deliveries,
)

INSPECTION_YIELD = Decimal("0.965")

YIELD_ALERTS = Table(
    "yield_alerts",
    schema_of(
        scope=TEXT,
        month=TEXT,
        machine_name=TEXT,
        batch_count=LONG,
        avg_yield=DOUBLE,
        alert=BOOLEAN,
    ),
    key=("scope", "month", "machine_name"),
)
# One row per blended batch. A final-stage row dated within the SLA sets `is_on_time`, which clears any breach.
SLA_STATUSES = Table(
    "sla_standings",
    schema_of(
        jo_id=LONG,
        dosage_form=TEXT,
        start_date=DATE,
        end_date=DATE,
        allowed_days=INT,
        is_on_time=BOOLEAN,
    ),
    key=("jo_id",),
)


def yield_alerts(
    fact: DataFrame,
    machines: DataFrame,
    stage: str = plant.ENCAPSULATION,
    threshold: Decimal = INSPECTION_YIELD,
) -> DataFrame:
    """Compute a stage's monthly mean yield, overall and per machine, setting `alert` when it is below `threshold`."""
    runs = get_dated_runs(get_runs_with_yield(filter_runs_by_stage(fact, stage)))
    scopes = array(
        struct(lit("month").alias("scope"), lit("ALL").alias("machine_name")),
        struct(lit("machine").alias("scope"), "machine_name"),
    )
    totals = (
        runs.join(machines.select("machine_id", "machine_name"), "machine_id", "left")
        .select("month_id", "yield_pct", inline(scopes))
        .filter(col("machine_name").isNotNull())
        .groupBy("scope", "month_id", "machine_name")
        .agg(
            count("*").alias("batch_count"), yield_sum(col("yield_pct")).alias("total")
        )
    )
    yield_total = col("total")
    batch_count = col("batch_count")
    return totals.select(
        *(
            "scope",
            format_month("month_id").alias("month"),
            "machine_name",
            batch_count,
        ),
        mean_yield(yield_total, batch_count).alias("avg_yield"),
        (yield_total < batch_count * threshold).alias("alert"),
    )


def batch_spans(
    fact: DataFrame, products: DataFrame, sla_days: int = plant.SLA_DAYS
) -> DataFrame:
    """Return each blended batch's start and end dates, with `is_on_time` set if it finished within `sla_days`.

    A batch's rows may arrive in any order. The aggregation state holds the product and one date per stage, which is
    smaller than the state of a stream-stream join and never expires.
    """
    stage_dates = (
        at_stage(stage, "date_id").alias(f"{stage}_date_id")
        for stage in plant.YIELD_STAGES
    )
    batches = (
        get_dated_runs(filter_runs_by_stage(fact, *plant.YIELD_STAGES))
        .groupBy("jo_id")
        .agg(
            at_stage(plant.DRY_BLENDING, "product_id").alias("product_id"), *stage_dates
        )
        .join(products.select("product_id", "dosage_form", "final_stage"), "product_id")
        .withColumn("final_date_id", at_final_stage("date_id"))
    )
    start = date_id_to_date("dry_blending_date_id")
    end = date_id_to_date("final_date_id")
    spans = batches.select(
        "jo_id", "dosage_form", start.alias("start_date"), end.alias("end_date")
    )
    is_on_time = coalesce(datediff("end_date", "start_date") <= sla_days, lit(False))
    return spans.withColumns({"allowed_days": lit(sla_days), "is_on_time": is_on_time})


def sla_breaches(sla_statuses: DataFrame, as_of_date: date) -> DataFrame:
    """Return the batches in SLA_STATUSES that finished 'late', or are unfinished and 'overdue' on `as_of_date`.

    The date is applied at read time because a batch can become overdue without any new row arriving.
    """
    elapsed_days = datediff(coalesce("end_date", lit(as_of_date)), "start_date")
    status = when(isnull("end_date"), "overdue").otherwise("late")
    at_risk = sla_statuses.filter("NOT is_on_time").withColumns(
        {"elapsed_days": elapsed_days, "status": status}
    )
    return at_risk.filter("elapsed_days > allowed_days").drop(
        "allowed_days", "is_on_time"
    )


def track_yield_alerts(
    star: Star, inbox: str, location: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert into YIELD_ALERTS at `location` as fact rows arrive in `inbox`, without waiting for the month to end."""
    fact = read_deliveries(star.machines.sparkSession, inbox, FACT, pace)
    return start_upsert_stream(
        yield_alerts(fact, star.machines), YIELD_ALERTS, location, pace
    )


def track_sla_breaches(
    star: Star, inbox: str, location: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert into SLA_STATUSES at `location` as fact rows arrive in `inbox`. Query it with `sla_breaches`."""
    spans = batch_spans(
        read_deliveries(star.products.sparkSession, inbox, FACT, pace), star.products
    )
    return start_upsert_stream(spans, SLA_STATUSES, location, pace, large_state=True)
