"""Submit independent Spark jobs from several driver threads.

Spark schedules jobs from different threads concurrently, so independent
writes (one table per dataset, Silver and quarantine, two Gold tables) share
the cluster instead of running one after another.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def run_all(tasks: list[Callable[[], T]]) -> list[T]:
    """Run the callables concurrently; results in task order; the first error is raised."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(len(tasks), MAX_CONCURRENT_JOBS)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def spread(df, *keys):
    """Hash-partition ``df`` by ``keys`` over all cores when it arrives in fewer partitions.

    Small inputs (one file, one split) would otherwise run CPU-heavy row work
    (JSON validation, tokenising) in a single task; inputs that are already
    split at least as finely are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)
