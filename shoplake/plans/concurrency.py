"""Submitting independent Spark jobs together.

Tables of one lake layer do not depend on each other, so their jobs are submitted
from a few driver threads at once.  Spark schedules them side by side on the
cluster, so small tables no longer leave executors idle while they run one after
another.  Each job writes to a folder of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

DEFAULT_PARALLEL_JOBS = 12


def run_together(tasks: list[Callable[[], object]], max_jobs: int = DEFAULT_PARALLEL_JOBS) -> list[object]:
    """Run the callables concurrently and return their results in order; the first error is raised."""
    if len(tasks) <= 1 or max_jobs <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
