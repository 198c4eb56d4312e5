"""Fault injection that simulates executor loss in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.002


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once per job that polling finds active inside the block.

    Yields a set that is updated with the IDs of the stages that Spark retries.
    """
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    retried_stage_ids = set()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    executor_id = spark._jsc.sc().env().executorId()
    seen_job_ids: set[int] = set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                seen_job_ids.update(new_job_ids)
            stages = filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            )
            retried_stage_ids.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
        future.result()
