"""Measure shuffle skew across Spark tasks with broadcast joins disabled."""

from collections.abc import Callable
from unittest.mock import patch
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripstrata.operators import joins
from tripstrata.session import session_settings

# The AQE skew join thresholds are left unchanged.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def max_shuffle_records_per_task(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> int:
    """Return the most shuffle records read by any task while building and executing a DataFrame."""
    job_group = uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, NO_BROADCAST_CONF), patch.object(
            joins, "HEAP_SHARE", 0
        ):
            build_df().write.format("noop").mode("overwrite").save()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    max_records = 0
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = jvm_context.statusStore().taskList(stage_id, 0, 1000)
        for i in range(tasks.size()):
            records_read = (
                tasks.apply(i).taskMetrics().get().shuffleReadMetrics().recordsRead()
            )
            max_records = max(max_records, records_read)
    return max_records
