"""Submit independent Spark actions together so their jobs run side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_together(actions: list[Callable[[], object]]) -> list[object]:
    """Run each action (typically a write) from its own thread and wait for all.

    Spark schedules the jobs of concurrent threads at the same time, so small
    independent jobs share the executors instead of queueing. Results come back
    in order; the first failure is raised after every action has finished.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
