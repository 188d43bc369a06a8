"""Fault injection helpers that simulate cluster failures."""

from concurrent.futures import wait


def lose_shuffle_files_until_done(spark, future) -> int:
    """Simulate losing the only worker whenever a new stage starts, and return the number of retried stages."""
    context = spark.sparkContext._jsc.sc()
    host = context.env().blockManager().blockManagerId().host()
    tracker, seen_stage_ids = spark.sparkContext.statusTracker(), set()
    while wait([future], timeout=0.005).not_done:
        if new_stage_ids := set(tracker.getActiveStageIds()) - seen_stage_ids:
            context.dagScheduler().workerRemoved("worker", host, "lost, for the test")
            seen_stage_ids |= new_stage_ids
    return sum(
        stage.currentAttemptId > 0
        for stage in map(tracker.getStageInfo, seen_stage_ids)
        if stage
    )
