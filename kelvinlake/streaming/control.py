"""Helpers for awaiting and monitoring streaming queries, with stall detection."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark import SparkContext
from pyspark.sql.streaming import StreamingQuery

# How long a query may run without completing a task or a micro-batch.
STALL_TIMEOUT = timedelta(hours=2)
_POLL_SECONDS = 0.05


def finish(query: StreamingQuery, stall_timeout: timedelta = STALL_TIMEOUT) -> None:
    """Wait for a query to process its backlog and terminate, propagating any failure."""
    try:
        _wait(query, stall_timeout, until=lambda: False)
    finally:
        query.stop()


def catch_up(query: StreamingQuery, stall_timeout: timedelta = STALL_TIMEOUT) -> None:
    """Wait for a query to process all available input, stopping it if it stalls."""
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(query.processAllAvailable)
        try:
            _wait(query, stall_timeout, until=future.done)
        finally:
            if not future.done():
                query.stop()
        future.result()


def await_first_batch(
    query: StreamingQuery, stall_timeout: timedelta = STALL_TIMEOUT
) -> None:
    """Wait for a long-running query to report its first progress update."""
    _wait(query, stall_timeout, until=lambda: query.lastProgress is not None)


def supervise(queries: list[StreamingQuery], duration: timedelta) -> None:
    """Monitor queries for ``duration``. Return early if one stops, and raise if one fails."""
    deadline = time.monotonic() + duration.total_seconds()
    while queries and time.monotonic() < deadline:
        if any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            return


def _wait(
    query: StreamingQuery, stall_timeout: timedelta, until: Callable[[], bool]
) -> None:
    """Block until the query ends or ``until()`` is true. Check progress every ``stall_timeout``."""
    progress = _get_progress_marker(query)
    deadline = time.monotonic() + stall_timeout.total_seconds()
    while not query.awaitTermination(_POLL_SECONDS) and not until():
        if time.monotonic() >= deadline:
            if progress == (progress := _get_progress_marker(query)):
                raise TimeoutError(
                    f"{query.name} made no progress within {stall_timeout}"
                )
            deadline = time.monotonic() + stall_timeout.total_seconds()


def _get_progress_marker(query: StreamingQuery) -> tuple:
    """Return a value that changes whenever a micro-batch, or a task within one, completes."""
    tracker = SparkContext.getOrCreate().statusTracker()
    job_ids = set(tracker.getJobIdsForGroup(str(query.runId)))
    active_jobs = filter(
        None, map(tracker.getJobInfo, job_ids & set(tracker.getActiveJobsIds()))
    )
    stages = filter(
        None, (tracker.getStageInfo(i) for job in active_jobs for i in job.stageIds)
    )
    last_progress = query.lastProgress
    completed_tasks = sum(stage.numCompletedTasks for stage in stages)
    return (
        last_progress and last_progress.batchId,
        max(job_ids, default=None),
        completed_tasks,
    )
