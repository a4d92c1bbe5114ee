"""Prevent two Spark applications from using the same checkpoint concurrently.

Spark only tracks queries within its own application, so a running job also keeps a lease marker
next to its checkpoint, named with its application ID, a timestamp and its read mode. The marker is
removed when the job ends and expires if the application crashes. A job that cannot renew its
lease is stopped before the lease expires.
"""

from __future__ import annotations

import atexit
import logging
import random
import threading
import time
import uuid

from py4j.protocol import Py4JError
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from postflow.errors import AlreadyRunningError
from postflow.sources.storage import Location, Marker

logger = logging.getLogger(__name__)

RENEW_SECONDS = 10
LAPSE_SECONDS = 60
STANDBY_POLL_SECONDS = 2


class Lease:
    """This application's exclusive lease on a checkpoint directory."""

    def __init__(self, progress: Location, mode: str):
        self._progress = progress
        self._mode = mode
        self._renewed_at = 0.0
        self._folder = progress / "_leases"
        self._application = progress.spark.sparkContext.applicationId
        self._marker: Marker | None = None
        self._lock = threading.Lock()

    def acquire(self, stand_by: bool) -> None:
        """Acquire the lease. With ``stand_by``, wait if another application holds it in the same mode."""
        while True:
            # Write the marker before checking, so at least one of two racing applications sees the other.
            self._renew()
            other_holder = self._rival()
            if other_holder is None:
                return
            self.release()
            app_id, mode = other_holder
            if not stand_by or mode != self._mode:
                raise AlreadyRunningError(
                    f"{self._progress.name} already has a reader in application {app_id} ({mode})"
                )
            logger.info("%s stands by for application %s", self._progress.name, app_id)
            time.sleep(random.uniform(0.5, 1.5) * STANDBY_POLL_SECONDS)

    def hold_during(self, query: StreamingQuery) -> None:
        """Keep renewing the lease in the background, and release it when ``query`` ends."""

        def run_heartbeat() -> None:
            try:
                while not query.awaitTermination(RENEW_SECONDS):
                    if not self._is_kept():
                        logger.error(
                            "%s has lost its lease and is stopped", self._progress.name
                        )
                        query.stop()
            except StreamingQueryException:
                logger.debug(
                    "%s has failed; its caller is told why", self._progress.name
                )
            finally:
                self.release()
                atexit.unregister(self.release)

        atexit.register(self.release)
        threading.Thread(
            target=run_heartbeat, name=f"lease-{self._progress.name}", daemon=True
        ).start()

    def release(self) -> None:
        self._replace_marker(None)

    def _is_kept(self) -> bool:
        """Try to renew the lease. Return False if it has expired or could expire before the next retry."""
        if time.time() - self._renewed_at >= LAPSE_SECONDS:
            return False
        try:
            self._renew()
        except (OSError, Py4JError):
            logger.warning(
                "%s could not renew its lease", self._progress.name, exc_info=True
            )
        return time.time() - self._renewed_at < LAPSE_SECONDS - 2 * RENEW_SECONDS

    def _renew(self) -> None:
        now = time.time()
        marker = Marker(
            self._folder,
            f"{self._application}@{int(now)}@{self._mode}.{uuid.uuid4().hex}",
        )
        self._renewed_at = now
        self._replace_marker(marker)

    def _replace_marker(self, marker: Marker | None) -> None:
        with self._lock:
            old_marker, self._marker = self._marker, marker
            if old_marker is not None:
                old_marker.remove()

    def _rival(self) -> tuple[str, str] | None:
        """Return the ID and read mode of another application with an unexpired lease, if any."""
        for name in self._folder.names():
            app_id, renewed_at, suffix = name.rsplit("@", 2)
            if (
                app_id != self._application
                and time.time() - int(renewed_at) < LAPSE_SECONDS
            ):
                return app_id, suffix.partition(".")[0]
        return None
