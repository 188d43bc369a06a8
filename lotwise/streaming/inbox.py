"""Streaming source of inbox events. Progress is tracked by offsets, so no file names are stored.

An offset holds the sequence number of the latest arrival registered by `land_files` and the time of the latest *sweep*:
a full scan of the inbox for files added by other means. Spark starts no job until one of the two changes.
"""

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from lotwise.runtime.files import SharedPath
from lotwise.runtime.scratch import Scratch
from lotwise.sources.folders import list_files
from lotwise.sources.landing import arrived_files, last_arrival

# Matches paths that Spark's built-in file sources treat as hidden and skip.
_HIDDEN_FROM_SPARK = r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_$"


class _InboxOffsetReader(DataSourceStreamReader):
    def __init__(self, uri: str, sweep_seconds: float):
        self._uri = uri
        self._sweep_seconds = sweep_seconds
        self._swept_at: float | None = None

    def initialOffset(self) -> dict:
        return {"arrival": 0, "swept_at": None}

    def latestOffset(self) -> dict:
        if (
            self._swept_at is None
            or time.time() >= self._swept_at + self._sweep_seconds
        ):
            self._swept_at = time.time()
        return {"arrival": last_arrival(self._uri), "swept_at": self._swept_at}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if (
            start.get("swept_at") == end["swept_at"]
            and start["arrival"] < end["arrival"]
        ):
            return [InputPartition((start["arrival"] + 1, end["arrival"]))]
        return [InputPartition((None, None))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield partition.value


class InboxEventSource(DataSource):
    """Streaming data source used by `read_inbox_events`."""

    def schema(self) -> str:
        return "first_arrival long, last_arrival long"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _InboxOffsetReader(
            self.options["uri"], float(self.options["sweep_seconds"])
        )


def read_inbox_events(
    spark: SparkSession, inbox: str, sweep_seconds: float
) -> DataFrame:
    """Stream one event per micro-batch: a range of new arrivals, or nulls for a full scan. Always starts with a scan."""
    inbox_path = SharedPath(spark, inbox)
    inbox_path.require("inbox")
    spark.dataSource.register(InboxEventSource)
    return spark.readStream.format(InboxEventSource.name()).load(
        uri=str(inbox_path), sweep_seconds=sweep_seconds
    )


def list_candidate_files(
    spark: SparkSession, inbox: str, news: Row, scratch: Scratch
) -> DataFrame:
    """List the files that may be new, given an event from `read_inbox_events`."""
    if news.first_arrival is None:
        return list_files(spark, inbox, scratch)
    return arrived_files(spark, inbox, range(news.first_arrival, news.last_arrival + 1))


def files_hidden_from_streams(
    spark: SparkSession, inbox: str, scratch: Scratch
) -> DataFrame:
    """Return the `source_file` and `reason` of each file that a Parquet file stream would silently skip."""
    is_hidden = col("path").rlike(_HIDDEN_FROM_SPARK)
    reason = (
        when(col("file_size") == 0, "empty")
        .when(is_hidden, "hidden by its name")
        .alias("reason")
    )
    return list_files(spark, inbox, scratch).select("source_file", reason).dropna()
