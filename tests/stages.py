"""Helpers for inspecting the task input and shuffle read metrics recorded by Spark's listener."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_max_shuffle_rows(
    spark: SparkSession, job: Callable[[], list]
) -> tuple[int, list]:
    """Run a job and return the maximum shuffle records read by any task, plus the job's rows."""
    task_metrics, rows = _collect_task_metrics(spark, job)
    return (
        max(
            (metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics),
            default=0,
        ),
        rows,
    )


def count_input_rows(spark: SparkSession, job: Callable[[], None]) -> int:
    """Run a job and return the total number of rows its tasks read from files."""
    task_metrics, _ = _collect_task_metrics(spark, job)
    return sum(metrics.inputMetrics().recordsRead() for metrics in task_metrics)


def _collect_task_metrics[T](
    spark: SparkSession, job: Callable[[], T]
) -> tuple[list, T]:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        result = job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, task_metrics = sc._jsc.sc(), []
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {
        stage_id for job_info in job_infos for stage_id in job_info.stageIds
    }:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
        for index in range(tasks.size()):
            if (metrics := tasks.apply(index).taskMetrics()).isDefined():
                task_metrics.append(metrics.get())
    return task_metrics, result


def make_single_partition_session(spark: SparkSession) -> SparkSession:
    """Create a session where a few thousand rows are too large for a shuffle partition or broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    return session
