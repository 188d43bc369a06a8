"""Ingest an inbox into a *feed*: the sheet rows of all delivered files, written exactly once for downstream streams.

Spark's file source reads a single format, skips hidden files, fails on corrupt files and tracks every file name on the
driver. A feed replaces the inbox with a few large, valid Parquet files, and logs the status of every delivered
file. Each delivery is one *part*. Its rows are staged, its log entries are committed, and only then are the rows
moved to the output folder. A crash therefore never duplicates rows, and the next run completes the move.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from lotwise.runtime.files import SharedPath
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import BATCH_SHEET, LONG, TEXT, Table, schema_of
from lotwise.sources.decoding import decode_files
from lotwise.sources.records import INBOX_FORMATS, READ, REFUSED, reconcile
from lotwise.sources.snapshots import Snapshot
from lotwise.streaming.backlog import FILE_VERSION, process_backlog
from lotwise.streaming.inbox import read_inbox_events
from lotwise.streaming.sink import AVAILABLE_NOW, Pace, start_stream

# One log entry per version of each delivered file.
FEED_LOG = Table(
    "feed_log",
    schema_of(
        source_file=TEXT,
        file_format=TEXT,
        status=TEXT,
        row_count=LONG,
        filled_cells=LONG,
        reason=TEXT,
        file_size=LONG,
        modified_ns=LONG,
        part=TEXT,
    ),
    key=FILE_VERSION,
)
ALREADY_READ_REASON = (
    "a file of this name was read before; deliver changes under a new name"
)

_INBOX_BYTES_PER_FILE = 128 << 20
_RECEIVED_AT = "timestampadd(MICROSECOND, modified_ns div 1000, TIMESTAMP_NTZ'1970-01-01') AS received_at"


def rows_folder(location: str) -> str:
    """Return the feed's output folder, which sheet-row streams use as their inbox."""
    return f"{location}/rows"


def feed_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read all sheet rows currently in the feed. `received_at` is the source file's modification time in UTC."""
    return spark.read.schema(BATCH_SHEET.schema).parquet(
        rows_folder(location), recursiveFileLookup=True
    )


def get_unresolved_rejections(spark: SparkSession, location: str) -> DataFrame:
    """Return the `source_file` and `reason` of each file whose latest log entry is a rejection."""
    log_entries = Snapshot.open(spark, location).read(FEED_LOG)
    return (
        log_entries.groupBy("source_file")
        .agg(max_by("reason", "part").alias("reason"))
        .dropna()
    )


def _staging_path(feed: Snapshot, part_id: str) -> SharedPath:
    return SharedPath(feed.spark, f"{feed.root}/staged/{part_id}")


def _publish_part(feed: Snapshot, part_id: str | None) -> None:
    """Move a committed part from staging to the output folder, unless it has already been moved."""
    if part_id and _staging_path(feed, part_id).exists():
        _staging_path(feed, part_id).move_to(
            SharedPath(feed.spark, f"{rows_folder(feed.root)}/{part_id}")
        )


def _stage_rows(files: DataFrame, decoded: DataFrame, staging_path: SharedPath) -> None:
    """Write the decoded rows to staging, coalescing by total input size to avoid small files."""
    arrival_times = files.selectExpr("source_file AS delivered_file", _RECEIVED_AT)
    rows = decoded.filter("source_row IS NOT NULL").join(
        arrival_times, "delivered_file"
    )
    inbox_bytes = files.agg(zeroifnull(F.sum("file_size"))).first()[0]
    coalesced = rows.coalesce(1 + inbox_bytes // _INBOX_BYTES_PER_FILE)
    coalesced.select(*BATCH_SHEET.schema.names, "delivered_file").write.parquet(
        str(staging_path)
    )


def _add_part(
    feed: Snapshot, files: DataFrame, scratch: Scratch, source_format: str
) -> Snapshot:
    transaction = feed.begin()
    already_read = feed.read(FEED_LOG).filter(col("status") == READ)
    part_id = f"{transaction.version:09d}-{uuid.uuid4().hex[:12]}"
    new_files = scratch.keep(files.join(already_read, "source_file", "left_anti"))
    decoded = scratch.keep(
        decode_files(new_files, scratch, INBOX_FORMATS[source_format])
    )
    _stage_rows(new_files, decoded, _staging_path(feed, part_id))

    reconciled = reconcile(new_files, decoded).withColumnRenamed(
        "file_name", "source_file"
    )
    redelivered = files.join(new_files, "source_file", "left_anti").withColumn(
        "reason", lit(ALREADY_READ_REASON)
    )
    log_entries = reconciled.unionByName(
        redelivered, allowMissingColumns=True
    ).withColumn("part", lit(part_id))
    log_entries = log_entries.fillna(
        {"status": REFUSED, "row_count": 0, "filled_cells": 0}
    )
    transaction.append(FEED_LOG, log_entries.select(*FEED_LOG.schema.names))
    committed = transaction.commit()
    _publish_part(committed, part_id)
    return committed


def feed_from_inbox(
    spark: SparkSession,
    inbox: str,
    location: str,
    pace: Pace = AVAILABLE_NOW,
    source_format: str = "any",
    sweep_seconds: float = 0,
) -> StreamingQuery:
    """Append the raw rows of workbooks and exports arriving under `inbox` to the feed at `location`.

    Every file, regardless of name or depth, is logged in FEED_LOG as fully read or rejected with a reason. A rejected
    file is retried when a corrected version replaces it. Streams cannot retract rows, so a file modified after ingestion
    is rejected to avoid double counting. `land_files` registers its arrivals; other files are found by a full scan, at
    most every `sweep_seconds`. Raises ValueError if the feed is located inside its own inbox.
    """
    if f"{SharedPath(spark, location)}/".startswith(f"{SharedPath(spark, inbox)}/"):
        raise ValueError(f"the feed {location} must not lie in its inbox")
    events = read_inbox_events(spark, inbox, sweep_seconds)
    add_part = partial(_add_part, source_format=source_format)
    SharedPath(spark, rows_folder(location)).make_folder()
    last_snapshot = Snapshot.open(spark, location)
    _publish_part(
        last_snapshot, last_snapshot.read(FEED_LOG).agg(F.max("part")).first()[0]
    )

    def ingest_new_files(micro_batch: DataFrame) -> None:
        process_backlog(
            Snapshot.open(spark, location),
            FEED_LOG,
            inbox,
            micro_batch.first(),
            pace.files_per_delivery,
            add_part,
        )

    return start_stream(events, ingest_new_files, f"{location}/_streams/feed", pace)
