"""A file-based lease that prevents concurrent runs on the same lake."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from gloomcast.sources.paths import StorePath

logger = logging.getLogger(__name__)


class RunInProgress(RuntimeError):
    """Raised when another run holds the lease."""


@contextmanager
def exclusive_run(
    lease_dir: StorePath, ttl: timedelta = timedelta(minutes=10)
) -> Iterator[None]:
    """Hold a lease file in ``lease_dir`` while the block runs, or raise ``RunInProgress``.

    A heartbeat thread renews the lease, so a file older than ``ttl`` belongs to a killed run.
    Leases are numbered sequentially: if two runs detect the same expired lease, only one can
    create the next file.
    """
    latest_id = max(
        (int(name) for name in lease_dir.child_names() if name.isdigit()), default=0
    )
    is_held = (
        latest_id > 0
        and time.time() - (lease_dir / latest_id).modified_at() < ttl.total_seconds()
    )
    lease = None if is_held else (lease_dir / (latest_id + 1)).claim_file()
    if lease is None:
        raise RunInProgress(
            f"another run holds {lease_dir}; a killed run frees it after {ttl}"
        )

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(ttl.total_seconds() / 4):
            try:
                lease.write_text("")
            except Exception:
                logger.exception("could not renew %s; will try again", lease)

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease.remove()
