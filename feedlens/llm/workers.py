"""Memory of the Python workers, which go from job to job."""

from __future__ import annotations

import ctypes
import gc
import sys

import pyarrow as pa


def give_back() -> None:
    """Drops what earlier jobs left in this process and returns the memory to the system.

    Functions of earlier jobs may refer to themselves, and then stay with all that
    they hold until they are collected.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)
