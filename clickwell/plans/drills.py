"""Recovery drills: stop a load at chosen points, restart it, return the end state.

A drill proves on real data that a deployment survives interruptions: batches
published before a stop are kept, a batch stopped before publishing leaves no
trace, and the restarted load ends where an uninterrupted one would.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from clickwell.errors import LoadStopped


def stops_at(points: Sequence[str]) -> Callable[[str], None]:
    """A stop hook that interrupts the load once at each named point, in order."""
    remaining = list(points)

    def stop(point: str) -> None:
        if remaining and point == remaining[0]:
            remaining.pop(0)
            raise LoadStopped(point)

    return stop


def run_until_done(run: Callable[[Callable[[str], None]], object], points: Sequence[str],
                   max_attempts: int = 10):
    """Call ``run(stop)`` and restart it after each stop until it completes."""
    stop = stops_at(points)
    for _ in range(max_attempts):
        try:
            return run(stop)
        except LoadStopped:
            continue
    raise RuntimeError(f"load did not complete in {max_attempts} attempts")
