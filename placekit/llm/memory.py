"""Limit the memory footprint of Python workers, which Spark reuses across tasks and jobs."""

from __future__ import annotations

import gc
import threading
import time
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa


def release_freed_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators to the OS."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class IdleCache:
    """A per-worker cache for reusing large objects across tasks, cleared after ``seconds`` idle."""

    def __init__(self, seconds: float):
        self._seconds = seconds
        self._values: dict[Hashable, Any] = {}
        self._expiry = 0.0
        self._lock = threading.Lock()

    def get(self, key: Hashable, factory: Callable[[], Any]) -> Any:
        """Return the cached value for ``key``, creating it with ``factory`` on a cache miss."""
        with self._lock:
            if key not in self._values:
                self._values[key] = factory()
                if len(self._values) == 1:
                    threading.Thread(target=self._clear_when_idle, daemon=True).start()
            self._expiry = time.monotonic() + self._seconds
            return self._values[key]

    def _clear_when_idle(self) -> None:
        while True:
            with self._lock:
                if (remaining_seconds := self._expiry - time.monotonic()) <= 0:
                    self._values.clear()
                    break
            time.sleep(remaining_seconds)
        gc.collect()
        release_freed_memory()
