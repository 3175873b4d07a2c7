"""Collect stage metrics for the Spark jobs run by a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """A stage's completed tasks, shuffle records read and written, peak execution memory in bytes, and input records."""

    tasks: int
    rows_received: int
    rows_shuffled: int
    memory: int
    rows_read: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is filled with stage metrics on exit. Auto-broadcast is disabled to simulate large tables."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield metrics
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    scala_context = sc._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    for stage_id in {
        job_stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for job_stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = scala_context.statusStore().lastStageAttempt(stage_id)
            shuffle_records = stage.shuffleReadRecords(), stage.shuffleWriteRecords()
            metrics.append(
                StageMetrics(
                    stage.numCompleteTasks(),
                    *shuffle_records,
                    stage.peakExecutionMemory(),
                    stage.inputRecords()
                )
            )
