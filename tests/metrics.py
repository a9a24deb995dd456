"""Helpers for reading stage and task metrics from Spark's in-memory status store."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


def _run_marker_stage(spark: SparkSession) -> int:
    spark.range(1, numPartitions=1).collect()
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().jobsList(None).head().stageIds().head()


def collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run a job and return the aggregate metrics for each stage it started."""
    start_marker_id = _run_marker_stage(spark)
    job()
    stage_ids = range(start_marker_id + 1, _run_marker_stage(spark))
    tracked_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    return list(
        map(spark.sparkContext._jsc.sc().statusStore().lastStageAttempt, tracked_ids)
    )


def get_task_metrics(spark: SparkSession, stage) -> list:
    """Return the metrics for each task in a stage."""
    store = spark.sparkContext._jsc.sc().statusStore()
    tasks = _scala_seq_to_list(
        store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
    )
    return [task.taskMetrics().get() for task in tasks]


def max_task_shuffle_read_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the maximum number of shuffle records read by a single task."""
    task_metrics = (
        metrics
        for stage in collect_stage_metrics(spark, job)
        for metrics in get_task_metrics(spark, stage)
    )
    return max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics)
