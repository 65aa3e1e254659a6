"""Collect task counts and shuffle metrics for the Spark stages run in a code block."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    rows_sent: int
    rows_received: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated with the block's stage metrics after it exits."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks:
            attempt = store.lastStageAttempt(stage_id)
            shuffle_counts = attempt.shuffleWriteRecords(), attempt.shuffleReadRecords()
            stages.append(StageMetrics(attempt.numTasks(), *shuffle_counts))
