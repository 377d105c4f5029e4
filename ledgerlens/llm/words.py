"""Words of a text as 64-bit hashes, for n-gram work on whole texts."""

from __future__ import annotations

import numpy as np
import xxhash

from ledgerlens.llm.memory import WordMemory

_WORKER_HASHES = WordMemory()
_ODD = 0x9E3779B97F4A7C15  # its powers weigh the places of an n-gram


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_words(text: str | None) -> list[bytes]:
    """Words between spaces, tabs and line ends, with A-Z lower-cased; other letters stay."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word; this worker remembers a bounded number of them."""
    known = _WORKER_HASHES
    for w in known.missing(words):
        known[w] = xxhash.xxh3_64_intdigest(w)
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` words, in order."""
    total = np.full(max(0, len(hashes) - n + 1), n, np.uint64)
    for k in range(n):
        total = total + hashes[k:len(hashes) - n + 1 + k] * np.uint64(pow(_ODD, k + 1, 1 << 64))
    return mixed(total)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The :func:`ngram_hashes` of word pairs that are given as two columns."""
    total = first * np.uint64(_ODD)
    total += second * np.uint64(pow(_ODD, 2, 1 << 64))
    total += np.uint64(2)
    return mixed(total)
