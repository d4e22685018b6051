"""The one large table that a Python process keeps between tasks.

Spark hands Python processes on to later tasks, also of other jobs. A table that is costly to build is kept
for them, but only until a job of another kind starts there, so that tables of finished jobs don't add up.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import TypeVar

_Table = TypeVar("_Table")
_tables: dict = {}


def kept(build: Callable[..., _Table], *definition: str | bytes) -> _Table:
    """``build(*definition)``, built anew only if the process last kept something else."""
    key = build, definition
    if key not in _tables:
        release()
        _tables[key] = build(*definition)
    return _tables[key]


def release() -> None:
    """Forgets what the process keeps. Jobs that need memory of their own call this first.

    A table is many small objects, whose memory the C library would keep for the process. Where it can,
    it is asked to give it back to the system.
    """
    if _tables:
        _tables.clear()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
