"""Measure the input and shuffle volume of a block of code using Spark's stage metrics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Collect `rows_read` and `bytes_shuffled` for the block's jobs, populated only on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    prior_job_ids, metrics = get_job_ids(), Counter()
    yield metrics
    for stage_id in {
        s
        for job in get_job_ids() - prior_job_ids
        for s in tracker.getJobInfo(job).stageIds
    }:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )
