"""Words of a text, and functions of words remembered while a worker lives.

A word is a run of characters other than the six ASCII white-space characters.
Words follow a steep frequency law, so work done once per distinct word costs
little; ``Memo`` keeps those results in each Python worker within a fixed bound.
"""

from __future__ import annotations

import numpy as np
import xxhash

WORD = r"[^\x20\x09-\x0D]+"


class Memo(dict):
    """Results of :meth:`compute` by key, emptied when ``most`` keys are held.

    Keys longer than ``longest`` are computed anew each time, so neither the
    number nor the length of a corpus's words moves the memory needed.
    """

    most = 1 << 19
    longest = 64

    def compute(self, key):
        raise NotImplementedError

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; none for a null text."""
    return text.encode().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of a number, modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive word hashes; none if there are fewer.

    Long windows are hashed by rolling, as a difference of two running sums, so the
    time does not depend on their width.  Both ways give the same hashes.
    """
    count = len(hashes) - width + 1
    if count < 1:
        return np.empty(0, np.uint64)
    if width <= 16:
        mixed = np.zeros(count, np.uint64)
        for offset in range(width):
            mixed = mixed * np.uint64(_BASE) + hashes[offset : offset + count]
        return scramble(mixed)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.add.accumulate(hashes * _powers(pow(_BASE, -1, 1 << 64), len(hashes)), out=sums[1:])
    return scramble((sums[width:] - sums[:count]) * _powers(_BASE, len(hashes))[width - 1 :])
