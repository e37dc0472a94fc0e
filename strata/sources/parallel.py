"""Run independent Spark jobs concurrently from one driver.

Tables of one layer, or the source tables of one ingest, do not depend on each
other, so their jobs can share the cluster: a small table fills executors that
a large one leaves idle.  At most ``spark.strata.parallelWrites`` jobs run at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARALLEL_WRITES_CONF = "spark.strata.parallelWrites"
DEFAULT_PARALLEL_WRITES = 6


@contextmanager
def work_on(table: str) -> Iterator[None]:
    """Note on an error raised inside that it arose in the work on ``table``."""
    try:
        yield
    except Exception as exc:
        if table_at_fault(exc) is None:
            exc.table_at_fault = table
        raise


def table_at_fault(exc: BaseException) -> str | None:
    """The table whose work raised ``exc``, if that is known."""
    return getattr(exc, "table_at_fault", None)


def run_concurrently(spark: SparkSession, tasks: Sequence[tuple[str, Callable[[], object]]]) -> list:
    """Run ``(name, fn)`` tasks, at most the configured number at once; results in task order.

    When a task fails, no further task starts, the running ones finish, and the
    first error (in task order) is raised.  It names its task (see ``table_at_fault``).
    Tasks belong to the caller's job group, so cancelling that stops them too.
    """

    def named(name: str, fn: Callable[[], object]) -> object:
        with work_on(name):
            return fn()

    width = max(1, int(spark.conf.get(PARALLEL_WRITES_CONF, str(DEFAULT_PARALLEL_WRITES))))
    if width == 1 or len(tasks) <= 1:
        return [(name, named(name, fn)) for name, fn in tasks]
    with ThreadPoolExecutor(max_workers=min(width, len(tasks))) as pool:
        futures = [(name, pool.submit(inheritable_thread_target(spark)(named), name, fn)) for name, fn in tasks]
        results, first_error = [], None
        for name, fut in futures:
            try:
                results.append((name, fut.result()))
            except BaseException as exc:
                if first_error is None:
                    first_error = exc
                    for _, other in futures:
                        other.cancel()
        if first_error is not None:
            raise first_error
        return results
