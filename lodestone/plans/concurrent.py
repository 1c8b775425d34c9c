"""Running independent Spark actions side by side."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

# Independent writes submitted at once; each becomes its own Spark job on the shared cluster.
DEFAULT_PARALLELISM = 8


def run_concurrently(tasks: Sequence[Callable[[], T]], parallelism: int = DEFAULT_PARALLELISM) -> list[T]:
    """Runs the tasks from several driver threads so their Spark jobs share the executors
    instead of queueing one after another; returns results in task order and re-raises
    the first failure."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
