"""Streaming jobs over incoming sheet rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from lotwise.operators import rules
from lotwise.operators.cleaning import flag_overages, parse_cells
from lotwise.operators.dedupe import keep_last
from lotwise.schemas import (
    BATCH_SHEET,
    DATE_COLUMNS,
    DATE,
    LONG,
    TEXT,
    Table,
    schema_of,
)
from lotwise.streaming.sink import (
    AVAILABLE_NOW,
    Pace,
    start_upsert_stream,
    read_deliveries,
)

LATEST_JOB_ORDERS = Table(
    "latest_job_orders",
    schema_of(
        jo_number=TEXT,
        source_file=TEXT,
        source_row=LONG,
        product_name=TEXT,
        lot_number=TEXT,
        batch_size=LONG,
        **dict.fromkeys(DATE_COLUMNS, DATE),
        entries=LONG,
    ),
    key=("jo_number",),
)
ENTRY_COLUMNS = tuple(
    name for name in LATEST_JOB_ORDERS.schema.names if name != "entries"
)
SHEET_QUALITY = Table(
    "sheet_quality",
    schema_of(
        received_date=DATE,
        rows_received=LONG,
        missing_required=LONG,
        breaking_rules=LONG,
        overage_rows=LONG,
    ),
    key=("received_date",),
)


def latest_job_orders(sheet: DataFrame) -> DataFrame:
    """Return each job order's last entry in sheet order, with its `entries` count. State is one row per job order."""
    entries = sheet.select(*ENTRY_COLUMNS).filter(col("jo_number").isNotNull())
    return keep_last(parse_cells(entries), LATEST_JOB_ORDERS.key, count_as="entries")


def sheet_quality(sheet: DataFrame) -> DataFrame:
    """Count the rows received per day, and those with a missing required field, a rule violation or an overage."""
    return (
        flag_overages(parse_cells(sheet))
        .groupBy(col("received_at").cast("date").alias("received_date"))
        .agg(
            count("*").alias("rows_received"),
            count_if(rules.violates_any(rules.REQUIRED_FIELD_RULES)).alias(
                "missing_required"
            ),
            count_if(rules.violates_any(rules.SHEET_VALUE_RULES)).alias(
                "breaking_rules"
            ),
            count_if(col("compounding_overage") | col("encapsulation_overage")).alias(
                "overage_rows"
            ),
        )
    )


def track_latest_job_orders(
    spark: SparkSession, inbox: str, location: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert into LATEST_JOB_ORDERS at `location` as new, corrected and late sheet rows arrive in `inbox`."""
    job_orders = latest_job_orders(read_deliveries(spark, inbox, BATCH_SHEET, pace))
    return start_upsert_stream(
        job_orders, LATEST_JOB_ORDERS, location, pace, large_state=True
    )


def track_sheet_quality(
    spark: SparkSession, inbox: str, location: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert into SHEET_QUALITY at `location` as sheet rows arrive in `inbox`."""
    return start_upsert_stream(
        sheet_quality(read_deliveries(spark, inbox, BATCH_SHEET, pace)),
        SHEET_QUALITY,
        location,
        pace,
    )
