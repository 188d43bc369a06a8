"""Helpers for starting file streams and upserting their results into published tables."""

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from lotwise.operators.dedupe import keep_last
from lotwise.runtime.files import SharedPath
from lotwise.runtime.session import default_settings
from lotwise.schemas import LONG, Table
from lotwise.sources.snapshots import Snapshot

_DELIVERY = "delivery"
_CLEANUP_INTERVAL = 8
# State with one row per job order outgrows the executor heap. RocksDB stores it on disk and checkpoints only changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Pace(NamedTuple):
    """Trigger and rate limit settings for a stream.

    With an `interval` such as "5 minutes" the stream runs until stopped; without one it processes the available data
    and terminates. `files_per_delivery` limits how many files are processed at a time.
    """

    interval: str | None = None
    files_per_delivery: int | None = None


AVAILABLE_NOW = Pace()


def read_deliveries(
    spark: SparkSession, inbox: str, table: Table, trigger_config: Pace
) -> DataFrame:
    """Read the Parquet files arriving under `inbox` as a stream. Move files in only once they are fully written.

    `maxFileAge` is raised because Spark skips files over a week older than the newest by default, as late files often are.
    """
    SharedPath(spark, inbox).require("inbox")
    reader = spark.readStream.schema(table.schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if trigger_config.files_per_delivery:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_delivery)
    return reader.parquet(inbox)


def start_stream(
    df: DataFrame,
    handler: Callable[[DataFrame], object],
    checkpoint: str,
    trigger_config: Pace,
) -> StreamingQuery:
    """Call `handler` with the new or updated rows of each micro-batch, resuming from `checkpoint`.

    An interrupted micro-batch is replayed, so `handler` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    return writer.foreachBatch(lambda micro_batch, _: handler(micro_batch)).start()


def current_rows(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read a table from a snapshot, deduplicating to the latest row per key if an upsert stream wrote it."""
    df = snapshot.read(
        snapshot.table(table.name) if table.name in snapshot.table_names() else table
    )
    return (
        keep_last(df, table.key, [_DELIVERY]).drop(_DELIVERY)
        if _DELIVERY in df.columns
        else df
    )


def start_upsert_stream(
    df: DataFrame,
    table: Table,
    location: str,
    trigger_config: Pace,
    large_state: bool = False,
) -> StreamingQuery:
    """Upsert a streaming aggregate into `table` at `location` by appending each micro-batch's updated rows.

    Read the table with `current_rows`. Rows hold complete results, not deltas, so appends don't read the stored table
    and replaying a micro-batch is safe. The table is compacted once superseded rows may make up half of it.
    Set `large_state` to use RocksDB for aggregates whose state grows with the data.
    """
    spark = df.sparkSession
    changelog = replace(
        table, schema=StructType([*table.schema, StructField(_DELIVERY, LONG)])
    )

    def upsert(micro_batch: DataFrame) -> None:
        transaction = Snapshot.open(spark, location).begin()
        transaction.append(
            changelog,
            micro_batch.withColumn(_DELIVERY, lit(transaction.version).cast(LONG)),
        )
        row_counts = [folder.rows for folder in transaction.folders(changelog)]
        if len(row_counts) >= _CLEANUP_INTERVAL and sum(row_counts) >= 2 * max(
            row_counts
        ):
            transaction.replace(
                changelog,
                keep_last(transaction.read(changelog), table.key, [_DELIVERY]),
            )
        transaction.commit()

    with default_settings(spark, _ROCKSDB_STATE_SETTINGS if large_state else {}):
        return start_stream(
            df, upsert, f"{location}/_streams/{table.name}", trigger_config
        )
