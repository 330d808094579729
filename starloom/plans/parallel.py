"""Submitting independent Spark jobs together.

Writes of different tables do not depend on each other.  Submitted from
separate threads they run as concurrent Spark jobs, so the tasks of small
tables fill the cores instead of each job waiting for the last one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")


def run_all(jobs: Sequence[Callable[[], R]], max_parallel: int = 6) -> list[R]:
    """Run every job, concurrently, and return their results in order.

    If any job fails, the first failure in submission order is raised after
    all jobs have finished, so no write is left running in the background.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
    return [f.result() for f in futures]
