"""A broadcast array stored once per executor and shared by all of its Python workers.

Spark delivers a broadcast to an executor as a file, and each worker normally loads its own copy.
Here the workers memory-map the file instead, so they share its pages.
"""

from __future__ import annotations

import mmap
from collections.abc import Callable
from functools import cached_property

import numpy as np
from pyspark import SparkContext

# Marks the start of the array in the file. With pickle's 11-byte header it totals 32 bytes, keeping 64-bit alignment.
_ARRAY_START_MARKER = b"the array starts here"


class SharedArray:
    """An array of ``length`` uint64 values, which ``fill`` populates in place before it is broadcast."""

    def __init__(
        self, sc: SparkContext, length: int, fill: Callable[[np.ndarray], None]
    ) -> None:
        buffer = bytearray(_ARRAY_START_MARKER).ljust(
            len(_ARRAY_START_MARKER) + 8 * length, b"\0"
        )
        fill(np.frombuffer(buffer, np.uint64, offset=len(_ARRAY_START_MARKER)))
        self._broadcast = sc.broadcast(buffer)
        self._length = length

    @cached_property
    def value(self) -> np.ndarray:
        # Encrypted broadcasts have no backing file, so each worker falls back to its own copy.
        if path := getattr(self._broadcast, "_path", None):
            with open(path, "rb") as file:
                buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        else:
            buffer = self._broadcast.value
        offset = buffer.find(_ARRAY_START_MARKER) + len(_ARRAY_START_MARKER)
        return np.require(
            np.frombuffer(buffer, np.uint64, self._length, offset), requirements="A"
        )
