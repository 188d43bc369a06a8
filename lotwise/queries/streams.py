"""Streaming jobs run over a replay of the stored records. Each returns its final result."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotwise import plant
from lotwise.queries.trial import create_temp_warehouse
from lotwise.reports.listings import describe_runs
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import (
    BATCH_SHEET,
    BATCH_WORKBOOKS,
    JOB_ORDERS,
    LINEAGE,
    RAW_ROWS,
    STATUS_COLUMNS,
)
from lotwise.sources.snapshots import Snapshot
from lotwise.sources.tables import read_cleaning_lists, read_table
from lotwise.sources.warehouse import open_star
from lotwise.streaming import feed, runs, sheets
from lotwise.streaming.replay import replay_exports, replay_rows, replay_workbooks
from lotwise.streaming.sink import current_rows
from lotwise.streaming.workbooks import watch_workbooks


def stream_load_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived workbooks as they arrive, and return the fact rows for the job orders the stream loaded."""
    location = create_temp_warehouse(spark, folder).root
    config = read_cleaning_lists(spark, folder)
    job = partial(
        watch_workbooks, spark, location=location, lists=config, source_format="xlsx"
    )
    replay_workbooks(read_table(spark, folder, BATCH_WORKBOOKS), job)
    star = open_star(spark, location)
    # Only a load populates `source_row` and `is_overage`; both are null in rows seeded from the stored tables.
    loaded_orders_df = star.read(JOB_ORDERS).filter("source_row IS NOT NULL")
    return describe_runs(
        star,
        star.fact.filter("is_overage IS NOT NULL"),
        loaded_orders_df,
        "source_file",
    )


def stream_ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Stream CSV exports of the sheet into a feed and return the feed's rows. Cell values are preserved."""
    feed_path = Scratch(spark).path("feed")
    replay_exports(
        read_table(spark, folder, BATCH_SHEET),
        partial(feed.feed_from_inbox, spark, location=feed_path),
    )
    return feed.feed_rows(spark, feed_path).select(*RAW_ROWS.schema.names)


def stream_workbook_job_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the archived workbooks into a feed and track the latest record for each job order."""
    feed_path, output_path = map(Scratch(spark).path, ("feed", "results"))

    def ingest_and_track(inbox: str) -> StreamingQuery:
        feed.feed_from_inbox(
            spark, inbox, feed_path, source_format="xlsx"
        ).awaitTermination()
        return sheets.track_latest_job_orders(
            spark, feed.rows_folder(feed_path), output_path
        )

    replay_workbooks(read_table(spark, folder, BATCH_WORKBOOKS), ingest_and_track)
    return current_rows(Snapshot.open(spark, output_path), sheets.LATEST_JOB_ORDERS)


def stream_latest_job_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Track the latest sheet record for each job order as new, corrected and late rows stream in."""
    df = read_table(spark, folder, BATCH_SHEET)
    output_path = Scratch(spark).path("results")
    job = partial(sheets.track_latest_job_orders, spark, location=output_path)
    replay_rows(df.select(*sheets.ENTRY_COLUMNS), LINEAGE, job)
    return current_rows(Snapshot.open(spark, output_path), sheets.LATEST_JOB_ORDERS)


def stream_sheet_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Track daily data quality metrics for incoming sheet rows."""
    df = read_table(spark, folder, BATCH_SHEET)
    output_path = Scratch(spark).path("results")
    replay_rows(
        df.drop(*STATUS_COLUMNS),
        LINEAGE,
        partial(sheets.track_sheet_quality, spark, location=output_path),
    )
    return current_rows(Snapshot.open(spark, output_path), sheets.SHEET_QUALITY)


def stream_yield_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Track monthly mean encapsulation yield, overall and per machine, with an alert where it is below 96.5%."""
    star = open_star(spark, location)
    output_path = Scratch(spark).path("results")
    job = partial(runs.track_yield_alerts, star, location=output_path)
    replay_rows(
        star.fact.select("fact_id", "stage", "machine_id", "date_id", "yield_pct"),
        ["fact_id"],
        job,
    )
    return current_rows(Snapshot.open(spark, output_path), runs.YIELD_ALERTS)


def stream_sla_breaches(
    spark: SparkSession,
    location: str,
    reporting_day: date = date(plant.REPORT_YEAR, 12, 31),
) -> DataFrame:
    """Match streamed stage rows to find batches that finished late or are overdue as of the reporting day."""
    star = open_star(spark, location)
    output_path = Scratch(spark).path("results")
    job = partial(runs.track_sla_breaches, star, location=output_path)
    replay_rows(
        star.fact.select("jo_id", "stage", "product_id", "date_id"),
        ["jo_id", "stage"],
        job,
    )
    return runs.sla_breaches(
        current_rows(Snapshot.open(spark, output_path), runs.SLA_STATUSES),
        reporting_day,
    )
