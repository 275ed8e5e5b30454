"""Test that jobs return the same rows when lost shuffle output forces stage recomputation."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from dockcast.llm import queries
from dockcast.session import run_concurrently
from tests.support import get_data_dir, rows

# These jobs sample randomly, assign row numbers or write files, so a retry could change their results.
JOBS = [queries.source_mix, queries.embedding_near_dedup, queries.warc_revisits]


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by repeatedly unregistering all shuffle output.

    Each Spark job is disrupted at most once, so none exhausts its retries. Yields the stage IDs of the affected jobs.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event, stage_ids = threading.Event(), set()

    def drop_shuffle_output() -> None:
        affected_jobs = set()
        while not stop_event.wait(0.02):
            if (
                active_jobs := status_tracker.getActiveJobsIds()
            ) and affected_jobs.isdisjoint(active_jobs):
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                affected_jobs.update(active_jobs)
                stage_ids.update(
                    stage_id
                    for job_id in active_jobs
                    for stage_id in status_tracker.getJobInfo(job_id).stageIds
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield stage_ids
        finally:
            stop_event.set()
        future.result()


def test_results_are_unchanged_after_shuffle_output_loss(spark):
    def run_job(job) -> list[tuple]:
        return rows(job(spark, get_data_dir("sf0.001")))

    job_runners = [partial(run_job, job) for job in JOBS]
    expected = run_concurrently(spark, job_runners)
    with losing_shuffle_output(spark) as stage_ids:
        assert run_concurrently(spark, job_runners) == expected
    stage_infos = filter(
        None, map(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    )
    assert any(stage.currentAttemptId > 0 for stage in stage_infos)
