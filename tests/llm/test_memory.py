"""Tests for releasing worker memory by evicting idle cache entries."""

import time
import weakref

import numpy as np

from placekit.llm.memory import IdleCache


def test_cache_retains_active_entries_and_evicts_when_idle():
    cache = IdleCache(seconds=1)
    for _ in range(2):
        cached_ref = weakref.ref(cache.get("table", lambda: np.ones(8)))
        for _ in range(15):
            time.sleep(0.1)
            assert cache.get("table", lambda: np.zeros(8)) is cached_ref()
        deadline = time.monotonic() + 20
        while cached_ref() is not None and time.monotonic() < deadline:
            time.sleep(0.1)
        assert cached_ref() is None
