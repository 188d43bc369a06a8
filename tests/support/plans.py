"""Helpers for inspecting a job's materialised intermediate results, query plans and I/O metrics."""

import uuid
from collections.abc import Callable
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame

from lotwise.runtime.scratch import Scratch

# Make small tables behave like large ones: disable broadcast joins and treat a few kilobytes as a skewed partition.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


class RecordingScratch(Scratch):
    """A Scratch that records each input DataFrame in `plans` and its materialised result in `steps`."""

    def __init__(self, spark):
        super().__init__(spark)
        self.plans, self.steps = [], []

    def keep(self, df: DataFrame) -> DataFrame:
        self.plans.append(df)
        self.steps.append(materialised_df := super().keep(df))
        return materialised_df


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override the Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def rows_scanned(df: DataFrame) -> int:
    """Run the query and count the rows the Parquet reader decodes. It must be planned without adaptive execution."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


class JobMetrics(NamedTuple):
    """Input and shuffle write record counts for a set of Spark jobs."""

    read: int
    shuffled: int


def collect_job_metrics(spark, action: Callable[[], object]) -> JobMetrics:
    """Run the action with automatic broadcast joins disabled and return the combined metrics of its jobs."""
    context = spark.sparkContext
    group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    assert stages
    return JobMetrics(
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
    )
