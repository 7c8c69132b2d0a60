"""Hashes of all words of many texts at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
CHUNK_BYTES = 1 << 22


_known_powers: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2^64.

    They are kept for the next texts of the task.
    """
    if not _known_powers or len(_known_powers[0]) < n:
        _known_powers.clear()
        for base in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
            powers = np.full(n + n // 4 + 1, base, np.uint64)
            powers[0] = 1
            _known_powers.append(np.multiply.accumulate(powers))
    return [p[:n] for p in _known_powers]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that every part of them is a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any stretch of ``data`` follows, and factors for its first byte.

    ``(sums[end] - sums[first]) * factors[first]`` depends on the bytes alone.
    """
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    # One is added so that a zero byte counts as well.
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
    return sums, down


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words, A-Z lower-cased, and where each text's words begin.

    The second array has one more entry than there are texts. Equal words have
    equal hashes in every call.
    """
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    ends = np.cumsum([len(d) + 1 for d in data], dtype=np.int64)
    joined = np.frombuffer((b"\n".join(data) + b"\n").lower(), np.uint8)
    blank = _BLANK[joined]
    edges = np.flatnonzero(np.diff(np.r_[True, blank].view(np.int8)))
    first, last = edges[0::2], edges[1::2]
    sums, down = prefix_sums(joined)
    hashes = mixed((sums[last] - sums[first]) * down[first])
    return hashes, np.r_[0, np.searchsorted(first, ends)]


def in_chunks(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of the texts with about ``limit`` characters each; a longer text has its own."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        n = len(t or "")
        if i > start and size + n > limit:
            yield slice(start, i)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield slice(start, len(texts))
