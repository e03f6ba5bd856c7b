"""File-based leases that prevent concurrent jobs from doing the same work."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256
from uuid import uuid4

from tarmac.runtime.files import Location

LEASE_TTL_SECONDS = 60.0


class AlreadyRunning(RuntimeError):
    """Raised when another active job holds the lease."""


@contextmanager
def lease(
    root: Location,
    name: str,
    part: str | None = None,
    lapse_seconds: float = LEASE_TTL_SECONDS,
) -> Iterator[None]:
    """Hold the lease ``name`` on a store during the block, or raise ``AlreadyRunning``.

    Jobs with different ``part`` values can hold the lease concurrently; omitting ``part`` makes it
    exclusive. Each holder refreshes its own marker file as a heartbeat. A killed job's marker
    expires after ``lapse_seconds``, so a retry needs no manual cleanup.
    """
    part_hash = "" if part is None else sha256(part.encode()).hexdigest()
    folder = root / "_leases" / name
    token = f"{uuid4().hex}_{part_hash}"
    marker = folder / token
    released = threading.Event()

    def send_heartbeats() -> None:
        while not released.wait(lapse_seconds / 4):
            marker.write_text("")

    marker.write_text("")
    heartbeat = threading.Thread(target=send_heartbeats, daemon=True)
    heartbeat.start()
    try:
        mtimes_ms = folder.children()
        expiry_cutoff_ms = mtimes_ms.pop(token) - 1000 * lapse_seconds
        holders = (
            holder
            for holder, mtime_ms in mtimes_ms.items()
            if mtime_ms > expiry_cutoff_ms
        )
        if any(
            not part_hash or holder.partition("_")[2] in ("", part_hash)
            for holder in holders
        ):
            raise AlreadyRunning(f"Another {name} job is active on {root}")
        yield
    finally:
        released.set()
        heartbeat.join()
        marker.delete()
