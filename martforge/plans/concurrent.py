"""Submit independent Spark jobs at the same time.

The steps of a load that do not depend on each other (the six staging
writes, the five dimensions, the two facts, the checks) are small next to
the cluster; submitting them from separate threads lets Spark's scheduler
run their tasks side by side instead of leaving executors idle between them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_concurrently(tasks: dict[str, Callable[[], T]], max_workers: int | None = None) -> dict[str, T]:
    """Run every task, each in its own thread; return their results by name.

    All tasks are waited for; the first failure (in task order) is raised.
    """
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=max_workers or len(tasks), thread_name_prefix="martforge") as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        errors = [f.exception() for f in futures.values()]
    for error in errors:
        if error is not None:
            raise error
    return {name: f.result() for name, f in futures.items()}
