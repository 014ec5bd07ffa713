"""Test helpers for measuring partition sizes and task input row counts."""

import uuid

from pyspark.sql.functions import spark_partition_id


def record_max_partition_sizes(
    spark, monkeypatch, method_name: str, column: str
) -> list[int]:
    """Patch a DataFrame method to record the max partition row count of each result with `column`."""
    df_class, max_sizes = type(spark.range(0)), []
    original_method = getattr(df_class, method_name)

    def method_spy(*args, **kwargs):
        result_df = original_method(*args, **kwargs)
        if column in result_df.columns:
            partition_sizes = result_df.groupBy(spark_partition_id()).count().collect()
            max_sizes.append(max((count for _, count in partition_sizes), default=0))
        return result_df

    monkeypatch.setattr(df_class, method_name, method_spy)
    return max_sizes


def count_rows_read(spark, action) -> int:
    """Run `action` and return the number of rows its jobs read from files, per Spark task metrics."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )
