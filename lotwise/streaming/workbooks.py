"""Incrementally load workbooks and exports into the warehouse as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotwise.operators.cleaning import CleaningLists
from lotwise.plans.load import load_delivery
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import LOAD_LOG
from lotwise.sources.records import decode_delivery
from lotwise.sources.snapshots import Snapshot
from lotwise.sources.warehouse import open_warehouse
from lotwise.streaming.backlog import process_backlog
from lotwise.streaming.inbox import read_inbox_events
from lotwise.streaming.sink import AVAILABLE_NOW, Pace, start_stream


def watch_workbooks(
    spark: SparkSession,
    inbox: str,
    location: str,
    lists: CleaningLists,
    pace: Pace = AVAILABLE_NOW,
    source_format: str = "any",
    sweep_seconds: float = 0,
) -> StreamingQuery:
    """Load new or modified files under `inbox` into the warehouse at `location`.

    A file is new unless the load log has an entry with its current size and modification time. The log is committed
    atomically with the tables, so an interruption never loses or duplicates a file, and a rejected workbook is retried
    as soon as a corrected version replaces it. Sheet order takes precedence over arrival order: a late workbook whose
    name sorts earlier never overwrites a later one's batches. Restart after changing the cleaning config (`lists`).

    `land_files` registers its arrivals, so they load on the next trigger without a scan. Other files are found by a full
    inbox scan, at most every `sweep_seconds`. If a scan finds the inbox unchanged, the log is not read.
    """
    open_warehouse(spark, location)

    def load_files(warehouse: Snapshot, files: DataFrame, scratch: Scratch) -> Snapshot:
        delivery = decode_delivery(files, source_format, scratch)
        return load_delivery(warehouse, delivery, lists, keep_later=True).warehouse

    def ingest_new_files(micro_batch: DataFrame) -> None:
        process_backlog(
            open_warehouse(spark, location),
            LOAD_LOG,
            inbox,
            micro_batch.first(),
            pace.files_per_delivery,
            load_files,
        )

    checkpoint = f"{location}/_streams/workbooks"
    return start_stream(
        read_inbox_events(spark, inbox, sweep_seconds),
        ingest_new_files,
        checkpoint,
        pace,
    )
