"""Run tests in parallel worker processes, each with its own small Spark session.

On small inputs, Spark's runtime is dominated by single-threaded query planning. Several small sessions therefore finish
much faster than one large session, and no single session accumulates the caches of every test.
"""

import multiprocessing
import os
from collections import defaultdict
from itertools import chain, pairwise
from multiprocessing.connection import wait
from pathlib import Path

import pytest
from _pytest.runner import runtestprotocol
from pyspark import SparkContext

BYTES_PER_WORKER = 5_000_000_000
TESTS_PER_WORKER = 8


def usable_workers() -> int:
    """Return the number of workers (1 to 6) that fit the CPU and memory limits of the host or container."""
    memory_bytes = os.sysconf("SC_PAGE_SIZE") * os.sysconf("SC_PHYS_PAGES")
    for limit_path in (
        Path("/sys/fs/cgroup", name)
        for name in ("memory.max", "memory/memory.limit_in_bytes")
    ):
        if (
            limit_path.exists()
            and (cgroup_limit := limit_path.read_text().strip()).isdigit()
        ):
            memory_bytes = min(memory_bytes, int(cgroup_limit))
    num_cores = len(os.sched_getaffinity(0)) if hasattr(os, "sched_getaffinity") else 1
    return max(1, min(6, num_cores, memory_bytes // BYTES_PER_WORKER))


def run_in_parallel(session: pytest.Session, num_workers: int) -> None:
    """Distribute test groups across forked workers and report their results in the parent process."""
    hook = session.config.hook
    context = multiprocessing.get_context("fork")
    groups = _group_tests(session.items)
    next_group_index = context.Value("i", 0)
    pending_ids = {item.nodeid for item in session.items}

    def iter_worker_items():
        # If this worker's JVM has exited, leave the remaining groups to the other workers.
        while not SparkContext._gateway or SparkContext._gateway.proc.poll() is None:
            with next_group_index.get_lock():
                group_index, next_group_index.value = (
                    next_group_index.value,
                    next_group_index.value + 1,
                )
            if group_index >= len(groups):
                return
            yield from groups[group_index]

    def run_worker(pipe) -> None:
        for item, next_item in pairwise(chain(iter_worker_items(), [None])):
            reports = runtestprotocol(item, log=False, nextitem=next_item)
            pipe.send(
                [
                    hook.pytest_report_to_serializable(
                        config=session.config, report=report
                    )
                    for report in reports
                ]
            )

    session.config._tmp_path_factory.getbasetemp()
    pipes = []
    for _ in range(num_workers):
        reader, writer = context.Pipe(duplex=False)
        context.Process(target=run_worker, args=[writer], daemon=True).start()
        writer.close()
        pipes.append(reader)
    while pipes:
        for pipe in wait(pipes):
            try:
                reports = [
                    hook.pytest_report_from_serializable(
                        config=session.config, data=data
                    )
                    for data in pipe.recv()
                ]
            except EOFError:
                pipes.remove(pipe)
                continue
            hook.pytest_runtest_logstart(
                nodeid=reports[0].nodeid, location=reports[0].location
            )
            for report in reports:
                hook.pytest_runtest_logreport(report=report)
            hook.pytest_runtest_logfinish(
                nodeid=reports[0].nodeid, location=reports[0].location
            )
            pending_ids.discard(reports[0].nodeid)
            if session.shouldfail:
                next_group_index.value = len(groups)
    if session.shouldfail or pending_ids:
        raise session.Failed(
            session.shouldfail
            or f"A worker died, and these tests did not finish: {pending_ids}"
        )


def _group_tests(items: list[pytest.Item]) -> list[list[pytest.Item]]:
    """Group tests by file if they use module-scoped fixtures, otherwise individually, largest group first."""
    groups = defaultdict(list)
    for item in items:
        scopes = {
            fixture_defs[-1].scope
            for fixture_defs in item._fixtureinfo.name2fixturedefs.values()
        }
        groups[item.path if "module" in scopes else item.nodeid].append(item)
    return sorted(groups.values(), key=len, reverse=True)
