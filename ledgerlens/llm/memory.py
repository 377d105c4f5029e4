"""What a Python worker remembers between texts and tasks."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import filterfalse
from weakref import WeakValueDictionary

import pyarrow as pa


class WordMemory(dict):
    """Results for words, kept until they take about ``max_bytes``; then the memory starts anew."""

    def __init__(self, max_bytes: int = 54_000_000):
        super().__init__()
        self.max_bytes = max_bytes
        self.held_bytes = 0
        _MEMORIES[id(self)] = self

    def missing(self, words: Iterable) -> set:
        """The distinct words without a result yet; the caller adds them before it asks again."""
        if self.held_bytes > self.max_bytes:
            self.forget()
        # set.difference would walk through this whole memory, as it does for any but a plain dict.
        new = set(filterfalse(self.__contains__, set(words)))
        self.held_bytes += 150 * len(new) + sum(map(len, new))
        return new

    def forget(self) -> None:
        self.clear()
        self.held_bytes = 0


_MEMORIES: WeakValueDictionary[int, WordMemory] = WeakValueDictionary()


def free_memory() -> None:
    """Free what earlier steps of this worker remember of words, and what Arrow holds unused."""
    for memory in list(_MEMORIES.values()):
        memory.forget()
    pa.default_memory_pool().release_unused()
