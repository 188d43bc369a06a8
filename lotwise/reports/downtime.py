"""Downtime reports: periods when a machine was idle while its stage was active."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    posexplode,
    sort_array,
    when,
)

from lotwise.functions.dates import date_id_to_date
from lotwise.reports.ordering import stage_order
from lotwise.star import Star


def _machine_calendars(star: Star) -> DataFrame:
    """Return each machine with its stage's sorted `working_days` and its own `busy_days` across all stages.

    Both arrays are bounded by the number of calendar days and are computed in one pass over the fact table.
    """
    not_null_filter = (
        "stage IS NOT NULL AND machine_id IS NOT NULL AND date_id IS NOT NULL"
    )
    activity = (
        star.fact.select("stage", "machine_id", "date_id")
        .filter(not_null_filter)
        .distinct()
    )
    stage_days = activity.groupBy("stage").agg(
        sort_array(collect_set("date_id")).alias("working_days")
    )
    machine_days = activity.groupBy("machine_id").agg(
        collect_set("date_id").alias("busy_days")
    )
    machines = star.machines.withColumnRenamed("machine_stage", "stage").join(
        stage_days, "stage"
    )
    return machines.join(machine_days, "machine_id", "left").withColumn(
        "busy_days", coalesce("busy_days", array())
    )


def machine_idle_periods(star: Star) -> DataFrame:
    """Return each machine's maximal periods of consecutive idle working days, including retired machines.

    A working day is a date on which the machine's stage has a fact row with a machine. Other days, such as shutdowns,
    neither count toward nor split a period. `kind` distinguishes likely downtime (between_runs) from a machine that
    was not yet in use (leading), is no longer in use (ongoing) or was never used (throughout).
    """
    calendars = _machine_calendars(star).withColumn(
        "idle", array_except("working_days", "busy_days")
    )
    machine_columns = ("machine_id", "machine_name", "stage", "is_active")
    idle_days = calendars.select(
        *machine_columns,
        "working_days",
        posexplode("idle").alias("idle_before", "date_id"),
    ).select(
        *machine_columns,
        "date_id",
        (array_position("working_days", col("date_id")) - 1 - col("idle_before")).alias(
            "busy_before"
        ),
        (col("date_id") == element_at("working_days", -1)).alias("is_last"),
    )
    includes_first_day = col("busy_before") == 0
    includes_last_day = bool_or("is_last")
    kind = (
        when(includes_first_day & includes_last_day, "throughout")
        .when(includes_first_day, "leading")
        .when(includes_last_day, "ongoing")
    )
    idle_periods = idle_days.groupBy(*machine_columns, "busy_before").agg(
        F.min(date_id_to_date("date_id")).alias("first_day"),
        F.max(date_id_to_date("date_id")).alias("last_day"),
        count("*").alias("idle_days"),
        kind.otherwise("between_runs").alias("kind"),
    )
    return idle_periods.drop("busy_before").orderBy(
        stage_order(), "machine_name", "first_day"
    )
