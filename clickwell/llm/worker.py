"""What a Python worker remembers between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_held: dict[Hashable, Any] = {}


def release() -> None:
    """Forget it, for operators that need the worker's memory themselves, and give back what Arrow no longer uses."""
    _held.clear()
    pa.default_memory_pool().release_unused()


def held(key: Hashable, make: Callable[[], Any]) -> Any:
    """The worker's object for ``key``.

    Only the latest is kept, so that the vocabularies of operators that run one after the
    other in the same worker don't add up.
    """
    if key not in _held:
        release()
        _held[key] = make()
    pa.default_memory_pool().release_unused()  # large texts leave gaps behind
    return _held[key]
