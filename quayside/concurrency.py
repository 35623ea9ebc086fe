"""Run job steps concurrently so that a small step does not leave the cluster idle."""

import threading
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Step = Callable[[], Any]


class _CommitOrder(threading.local):
    """Thread-local record of the steps that must finish before the current thread can commit."""

    after: Sequence[Future] = ()


_commit_order = _CommitOrder()


def run_concurrently(spark: SparkSession, *steps: Step) -> list[Any]:
    """Run steps as concurrent Spark jobs and return their results in order.

    Steps compute and write their files in parallel but commit to their tables in the given order.
    A step commits only after all preceding steps have finished, and never if one of them failed.
    A step must not read a table that another step writes.
    """
    parent_dependencies = _commit_order.after

    def run_step(step: Step, dependencies: Sequence[Future]) -> Any:
        _commit_order.after = dependencies
        return step()

    futures: list[Future] = []
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        for step in steps:
            thread_target = inheritable_thread_target(spark)(run_step)
            futures.append(
                pool.submit(
                    copy_context().run,
                    thread_target,
                    step,
                    (*parent_dependencies, *futures),
                )
            )
    return [future.result() for future in futures]


def wait_for_earlier_steps() -> None:
    """Block until the current step can commit, re-raising any exception from an earlier step."""
    for future in _commit_order.after:
        future.result()
