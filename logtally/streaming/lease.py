"""A file-based lease for mutual exclusion between processes that share only a file system.

A process acquires the lease by atomically creating the next numbered file, then keeps that file's
modification time set to the lease expiry. If the holder dies, it blocks others only until the
lease expires. Clock skew between processes must be much smaller than the lease duration.
"""

import logging
import time
from collections.abc import Callable
from threading import Event, Thread

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from logtally.sources import files

# Grace period during which a new lease file counts as held, before its holder sets the expiry.
_SETTLING_SECONDS = 1


class Lease:
    """An exclusive lease, renewed by a background heartbeat while `is_alive` returns True."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seconds: float,
        is_alive: Callable[[], bool],
    ):
        self._spark = spark
        self._folder = folder
        self._seconds = seconds
        self._is_alive = is_alive
        self._name: str | None = None
        self._released = Event()
        self._heartbeat = Thread(target=self._keep, name=f"lease {folder}", daemon=True)

    def acquire(self) -> bool:
        """Try to acquire the lease; return False if it is already held."""
        latest_name = files.get_max_name(self._spark, self._folder)
        expires_at = (
            files.get_mtime(self._spark, f"{self._folder}/{latest_name}")
            if latest_name
            else 0
        )
        if time.time() < expires_at + _SETTLING_SECONDS:
            return False
        self._name = f"{int(latest_name or 0) + 1:09d}"
        if not files.try_create_marker(self._spark, f"{self._folder}/{self._name}"):
            return False
        self._hold_until(time.time() + self._seconds)
        self._heartbeat.start()
        return True

    def check(self) -> None:
        """Raise if another process has taken over the lease, which can happen after a long pause."""
        if files.get_max_name(self._spark, self._folder) != self._name:
            raise RuntimeError(f"another process has taken over {self._folder}")

    def release(self) -> None:
        """Release the lease so that it can be acquired again immediately."""
        self._released.set()
        self._heartbeat.join()
        self._hold_until(0)

    def _keep(self) -> None:
        while not self._released.wait(self._seconds / 5) and self._is_alive():
            try:
                self._hold_until(time.time() + self._seconds)
            except Py4JError:
                logging.getLogger(__name__).exception(
                    "could not renew %s", self._folder
                )

    def _hold_until(self, expires_at: float) -> None:
        files.set_mtime(self._spark, f"{self._folder}/{self._name}", expires_at)
