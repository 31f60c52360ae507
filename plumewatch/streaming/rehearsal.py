"""Run streaming jobs over replayed input. The jobs' settings must enable `stop_when_drained`."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql.streaming import StreamingQuery

from plumewatch.sources.replay import Replay
from plumewatch.streaming.job import StreamingJob

POLL_SECONDS = 0.02


@contextmanager
def running(*jobs: StreamingJob) -> Iterator[list[StreamingQuery]]:
    """Run the jobs concurrently and stop any queries still active on exit."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start())
            stack.callback(queries[-1].stop)
        yield queries


def drain(*jobs: StreamingJob) -> None:
    """Process all available input, then stop."""
    with running(*jobs) as queries:
        for job, query in zip(jobs, queries):
            job.wait_for(query)


def run_replay(replay: Replay, *jobs: StreamingJob) -> None:
    """Process the entire replay in a single uninterrupted run."""
    replay.release_all()
    drain(*jobs)


def run_replay_with_restart(replay: Replay, *jobs: StreamingJob) -> None:
    """Stop after the first batch with the remaining input pending, then resume from the checkpoints."""
    run_first_batch(replay, *jobs)
    drain(*jobs)


def run_first_batch(replay: Replay, *jobs: StreamingJob) -> None:
    """Process one batch and stop, releasing the remaining input while that batch runs."""
    replay.release_batch()
    with running(*jobs) as queries:
        while any(
            query.isActive and not query.status["isDataAvailable"] for query in queries
        ):
            time.sleep(POLL_SECONDS)
        replay.release_all()
        for job, query in zip(jobs, queries):
            job.wait_for(query)
