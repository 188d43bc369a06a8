"""Ingest an inbox of workbooks and exports into one raw table, recording the status of every delivered file."""

import logging

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import count

from lotwise.runtime.scratch import Scratch
from lotwise.schemas import DECODED_ROWS, FILE_STATUSES
from lotwise.sources.decoding import decode_files
from lotwise.sources.folders import list_files
from lotwise.sources.records import INBOX_FORMATS, Delivery, reconcile, sheet_rows
from lotwise.sources.tables import table_path, write_table

log = logging.getLogger(__name__)


def ingest_inbox(
    spark: SparkSession, folder: str, destination: str, source_format: str = "any"
) -> Delivery:
    """Recursively decode each file under `folder` once, and write two tables to `destination`.

    DECODED_ROWS holds the unmodified rows of all formats, each with its lineage and input file. A corrupt file is
    rejected entirely without affecting the others. FILE_STATUSES has one row per file, with counts taken from the
    written rows. A load from `destination` scans these tables and includes the rejected files in its own results.
    """
    with Scratch(spark) as scratch:
        files = list_files(spark, folder, scratch)
        observation = Observation()
        raw_df = decode_files(files, scratch, INBOX_FORMATS[source_format])
        decoded_df = write_table(raw_df, table_path(destination, DECODED_ROWS))
        reconciled_df = reconcile(files, decoded_df).observe(
            observation, count("reason").alias("refused")
        )
        statuses_df = write_table(reconciled_df, table_path(destination, FILE_STATUSES))
    if rejected_count := observation.get["refused"]:
        log.warning(
            "%d files were refused; see %s",
            rejected_count,
            table_path(destination, FILE_STATUSES),
        )
    return Delivery(sheet_rows(decoded_df), statuses_df)
