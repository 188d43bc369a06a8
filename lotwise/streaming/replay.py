"""Replay stored records to test a streaming job on historical data before it goes live.

Records are hash-partitioned into deliveries, so they arrive out of order. The job stops after each delivery
and resumes from its checkpoint for the next.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from lotwise.runtime.files import SharedPath
from lotwise.runtime.scratch import Scratch
from lotwise.runtime.session import PREFERRED_SETTINGS, default_settings
from lotwise.schemas import LINEAGE
from lotwise.sources.exports import write_exports
from lotwise.sources.landing import land_files

# Starts a query on an inbox folder that terminates once all available data is processed.
StartJob = Callable[[str], StreamingQuery]

DELIVERIES = 3


def _delivery_index(partition_keys: Sequence[str], num_deliveries: int) -> Column:
    return pmod(xxhash64(*partition_keys), lit(num_deliveries))


def _stream_settings(spark: SparkSession) -> AbstractContextManager:
    """Default to one shuffle partition per core instead of 200, since Spark never coalesces state partitions."""
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return default_settings(spark, PREFERRED_SETTINGS | shuffle_settings)


def replay_rows(
    df: DataFrame,
    partition_keys: Sequence[str],
    start_job: StartJob,
    num_deliveries: int = DELIVERIES,
) -> None:
    """Replay all rows, unchanged, as Parquet files. Rows with the same `partition_keys` values arrive together."""
    spark = df.sparkSession
    with Scratch(spark) as scratch, _stream_settings(spark):
        staging = scratch.path("waiting")
        inbox = scratch.path("inbox")
        df.withColumn(
            "delivery", _delivery_index(partition_keys, num_deliveries)
        ).write.partitionBy("delivery").parquet(staging)
        SharedPath(spark, inbox).make_folder()
        for index in range(num_deliveries):
            partition_path = SharedPath(spark, f"{staging}/delivery={index}")
            if partition_path.exists():
                partition_path.move_to(SharedPath(spark, f"{inbox}/{index}"))
                start_job(inbox).awaitTermination()


def replay_workbooks(
    archive: DataFrame, start_job: StartJob, num_deliveries: int = DELIVERIES
) -> None:
    """Replay all workbooks in an archive table as files."""
    with Scratch(archive.sparkSession) as scratch, _stream_settings(
        archive.sparkSession
    ):
        inbox = scratch.path("inbox")
        for index in range(num_deliveries):
            land_files(
                archive.filter(
                    _delivery_index(["source_file"], num_deliveries) == index
                ),
                inbox,
            )
            start_job(inbox).awaitTermination()


def replay_exports(
    sheet: DataFrame, start_job: StartJob, num_deliveries: int = DELIVERIES
) -> None:
    """Replay all sheet rows, unchanged, as CSV exports."""
    with Scratch(sheet.sparkSession) as scratch, _stream_settings(sheet.sparkSession):
        inbox = scratch.path("inbox")
        for index in range(num_deliveries):
            write_exports(
                sheet.filter(_delivery_index(LINEAGE, num_deliveries) == index),
                f"{inbox}/{index}",
            )
            start_job(inbox).awaitTermination()
