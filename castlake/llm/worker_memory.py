"""Keeping the Python workers of an executor small."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa

Batch = TypeVar("Batch")
# only the GNU C library has it; others return freed memory on their own
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: 0)


def one_by_one(batches: Iterator[Batch]) -> Iterator[Batch]:
    """The same batches, with memory that is no longer used given back to the system after each.

    Arrow and the C library keep freed memory for later use. Spark keeps its
    workers for later tasks, so what each has ever needed at once would add up
    over the workers of an executor.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
        _trim(0)
