"""Give memory back between the tasks of a Python worker.

Spark keeps Python workers for later tasks, of other operators too. What a
batch of texts took stays with the worker although it is free, because the
allocators keep it at hand, so the workers of a machine would hold the most
that any operator ever took.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")


def give_back() -> None:
    """Return free memory to the operating system, where its C library can do so."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def lean(work: Callable[[Iterator], Iterator[T]]) -> Callable[[Iterator], Iterator[T]]:
    """Let a function of batches give back what it no longer uses after each batch and at its end."""

    def freed(batches: Iterator) -> Iterator:
        for batch in batches:
            give_back()
            yield batch

    @wraps(work)
    def run(batches: Iterator) -> Iterator[T]:
        yield from work(freed(batches))
        give_back()

    return run
