"""Helpers for measuring a job's join key skew and shuffle row counts."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.samples import settings

# Simulate a large register: many tasks, and no join side small enough to broadcast.
_LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "100",
}


@contextmanager
def largest_join_keys(spark: SparkSession, monkeypatch) -> Iterator[list[int]]:
    """Record the maximum rows per key on both sides of each join on column names in the block."""
    df_class = type(spark.range(0))
    max_key_counts = []
    original_join = df_class.join

    def instrumented_join(left, right, on, how=None):
        for df in left, right:
            max_key_counts.append(
                df.groupBy(on).count().agg(F.max("count")).first()[0] or 0
            )
        return original_join(left, right, on, how)

    with settings(spark, _LARGE_TABLE_CONF), monkeypatch.context() as patch:
        patch.setattr(df_class, "join", instrumented_join)
        yield max_key_counts


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with each stage's shuffle write record count."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    record_counts = []
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield record_counts
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            record_counts.append(
                jvm_context.statusStore()
                .lastStageAttempt(stage_id)
                .shuffleWriteRecords()
            )
