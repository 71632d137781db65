"""A file-based lease that serializes table writes across threads and across applications that share only storage.

The lease holder owns a small lock file and touches it periodically as a heartbeat. If a waiting writer sees no
heartbeat for a full lease duration, it assumes the holder has died and marks the lease as expired. All writers then
move on to the next numbered lock file. The storage must support atomic create-if-absent, as HDFS, mounted disks, GCS
and Azure do.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from weakref import WeakValueDictionary

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from slotmill import files

log = logging.getLogger(__name__)

# All writers of a table must use the same lease duration, which must exceed the longest pause of a healthy writer.
LEASE_DURATION_SETTING = "spark.slotmill.lease.seconds"
_DEFAULT_LEASE_SECONDS = "120"
_RENEWALS_PER_LEASE_PERIOD = 8
_POLL_SECONDS = 0.05

_LEASES: WeakValueDictionary[str, Lease] = WeakValueDictionary()
_LEASES_LOCK = threading.Lock()


class LeaseLost(RuntimeError):
    """Raised when this writer stalled for longer than the lease duration and another writer took over."""


class Lease:
    """An exclusive write lease on one table, reentrant for the thread that holds it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._threads = threading.RLock()
        self._is_held = False
        self._number = 0

    @classmethod
    def of(cls, spark: SparkSession, table_path: str) -> Lease:
        """Return the process-wide lease instance for the table at ``table_path``."""
        folder = f"{files.qualify_path(spark, table_path)}/_lease"
        with _LEASES_LOCK:
            return _LEASES.setdefault(folder, cls(spark, folder))

    @contextmanager
    def held(self) -> Iterator[None]:
        """Block until the lease is acquired, and hold it until the context exits."""
        with self._threads, ExitStack() as stack:
            if not self._is_held:
                self._acquire(stack)
            yield
            self.confirm()

    def confirm(self) -> None:
        """Raise :class:`LeaseLost` if this writer no longer holds the lease."""
        if self._has_lapsed():
            raise LeaseLost(
                f"Another writer has taken over {self.folder}; raise {LEASE_DURATION_SETTING} if this recurs."
            )

    def _acquire(self, stack: ExitStack) -> None:
        lease_seconds = float(
            self.spark.conf.get(LEASE_DURATION_SETTING, _DEFAULT_LEASE_SECONDS)
        )
        last_heartbeat = None
        last_changed_at = time.monotonic()
        while True:
            while self._has_lapsed():
                self._number += 1
            path = f"{self.folder}/{self._number}.held"
            try:
                stack.enter_context(_temporary_flag(self.spark, path))
            except FileExistsError:
                if (
                    heartbeat := (path, files.get_modification_time(self.spark, path))
                ) != last_heartbeat:
                    last_heartbeat, last_changed_at = heartbeat, time.monotonic()
                elif (
                    heartbeat[1] is not None
                    and time.monotonic() - last_changed_at > lease_seconds
                ):
                    log.warning(
                        "Taking over %s from a writer that has stopped", self.folder
                    )
                    files.make_folder(
                        self.spark, f"{self.folder}/{self._number}.lapsed"
                    )
                time.sleep(_POLL_SECONDS)
            else:
                if not self._has_lapsed():
                    break
        stack.enter_context(
            self._renewed(path, lease_seconds / _RENEWALS_PER_LEASE_PERIOD)
        )

    @contextmanager
    def _renewed(self, path: str, interval_seconds: float) -> Iterator[None]:
        stop_event = threading.Event()

        def renew() -> None:
            while not stop_event.wait(interval_seconds):
                try:
                    files.touch(self.spark, path)
                except Py4JJavaError as error:
                    log.warning(
                        "Could not renew %s, and will try again: %s", path, error.errmsg
                    )

        renewal_thread = threading.Thread(
            target=renew, name="lease-renewal", daemon=True
        )
        renewal_thread.start()
        self._is_held = True
        try:
            yield
        finally:
            self._is_held = False
            stop_event.set()
            renewal_thread.join()

    def _has_lapsed(self) -> bool:
        return files.exists(self.spark, f"{self.folder}/{self._number}.lapsed")


@contextmanager
def _temporary_flag(spark: SparkSession, path: str) -> Iterator[None]:
    """Like :func:`files.flag`, but also remove the file on error so that a failed job does not block other writers."""
    stack = ExitStack()
    stack.enter_context(files.flag(spark, path))
    try:
        yield
    finally:
        stack.close()
