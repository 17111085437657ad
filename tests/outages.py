"""Fault injection that simulates an executor failure by dropping shuffle output mid-job."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event


@contextmanager
def losing_shuffles(spark, every: int = 1) -> Iterator[None]:
    """Drop all shuffle output once during one in ``every`` jobs that read a shuffle.

    The resulting fetch failures force Spark to retry the upstream stages. The block fails if no
    stage was retried, so a test cannot pass without exercising recovery.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    executor_id = spark._jsc.sc().env().executorId()
    stop_event, stages_by_job = Event(), {}

    def inject_shuffle_loss() -> None:
        shuffle_job_count = 0
        while not stop_event.wait(0.001):
            for job_id in set(status_tracker.getActiveJobsIds()) - stages_by_job.keys():
                stages_by_job[job_id] = list(status_tracker.getJobInfo(job_id).stageIds)
                if len(stages_by_job[job_id]) > 1:
                    shuffle_job_count += 1
                    if shuffle_job_count % every == 0:
                        map_output_tracker.removeOutputsOnExecutor(executor_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    stages = (
        status_tracker.getStageInfo(stage)
        for ids in stages_by_job.values()
        for stage in ids
    )
    assert any(
        stage and stage.currentAttemptId > 0 for stage in stages
    ), "no stage had to be repeated"
