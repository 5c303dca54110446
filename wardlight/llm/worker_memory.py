"""Per-job caching and memory cleanup for Python workers.

Spark reuses Python workers across jobs, and their memory counts towards the executor's. Unless it is released,
memory retained by earlier pipeline stages adds to the footprint of every later stage.
"""

import ctypes
import sys
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa

Value = TypeVar("Value")

_job_cache = {}
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def get_or_create_cached(job_id: str, factory: Callable[[], Value]) -> Value:
    """Return this worker's cached value for ``job_id``, creating it on first use.

    The value is evicted when the worker caches a value or releases memory for another job.
    """
    if job_id not in _job_cache:
        release_memory()
        _job_cache[job_id] = factory()
    return _job_cache[job_id]


def release_memory(current_job_id: str | None = None) -> None:
    """Evict values cached for other jobs, and return freed memory that the allocators would retain to the OS."""
    if current_job_id not in _job_cache:
        _job_cache.clear()
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(0)
