"""Memory of Python workers, which Spark keeps from task to task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

_ArrowTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def give_back() -> None:
    """Return memory that Arrow and the C library hold without using it to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def frugal(task: _ArrowTask) -> _ArrowTask:
    """A task for mapInArrow that gives its unused memory back when it ends.

    Without this a worker that has seen large texts holds on to hundreds of megabytes through all later tasks, next to
    the executor's own heap.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            give_back()

    return run
