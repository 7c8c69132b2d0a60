"""Stretches of a text that repeat themselves, found by block convolution.

A run is a stretch of words with smallest period q (words q apart are equal)
that spans at least two periods and that no neighbouring word extends. Periods
are searched in ranges that double. For each range the text is cut into blocks
so short that every run holds a whole one in its first part, which comes again
one period later. A number-theoretic transform gives the sum of squared
differences between a block and every place of the window after it; where the
sum is 0, the distance may be the period of a run, and the equal stretch is
followed to both ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecraft.llm.common import whole_text
from gatecraft.llm.tokens import in_chunks

LEAST_WORDS = 12
# 15 * 2^27 + 1, a prime, and a primitive root of it.
PRIME, ROOT = 2013265921, 31
# Numbers in an array of blocks or windows that are worked on at once.
CHUNK = 1 << 20

_P = np.uint64(PRIME)
_known_roots: dict[tuple[int, bool], np.ndarray] = {}


def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``, or of its inverse."""
    if (half, inverse) not in _known_roots:
        root = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
        step, powers = pow(root, -1, PRIME) if inverse else root, np.ones(1, np.uint64)
        while len(powers) < half:
            powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), PRIME)) % _P])
        _known_roots[half, inverse] = powers
    return _known_roots[half, inverse]


def _transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, whose length is a power of two, in bit-reversed order."""
    shape, half = rows.shape, rows.shape[1] // 2
    while half:
        pairs = rows.reshape(shape[0], -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % _P, (a + _P - b) * _roots(half, False) % _P], 2)
        half //= 2
    return rows.reshape(shape)


def _restore(rows: np.ndarray) -> np.ndarray:
    """Undo ``_transform``."""
    shape, half = rows.shape, 1
    while half < shape[1]:
        pairs = rows.reshape(shape[0], -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % _P
        rows = np.stack([(a + b) % _P, (a + _P - b) % _P], 2)
        half *= 2
    return rows.reshape(shape) * np.uint64(pow(shape[1], -1, PRIME)) % _P


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each row of ``blocks`` comes in the same row of ``windows``: rows and places.

    Sums are taken modulo a prime. So no place is missed, but a place that is
    returned still has to be compared word by word.
    """
    size, width = blocks.shape[1], windows.shape[1]
    length = 1 << (width - 1).bit_length()
    a, b = (np.zeros((len(blocks), length), np.uint64) for _ in range(2))
    a[:, 0], a[:, length - size + 1:], b[:, :width] = blocks[:, 0], blocks[:, :0:-1], windows
    products = _restore(_transform(a) * _transform(b) % _P)[:, :width - size + 1]
    squares = np.zeros((len(blocks), width + 1), np.uint64)
    np.cumsum(b[:, :width] ** 2 % _P, 1, out=squares[:, 1:])
    own = (a ** 2 % _P).sum(1, keepdims=True)
    sums = own + squares[:, size:] - squares[:, :width - size + 1]
    return np.nonzero(sums % _P == 2 * products % _P)


def _equal_ahead(words: np.ndarray, at: np.ndarray, distance: np.ndarray, most: int, step: int) -> np.ndarray:
    """How many words from ``at`` on, up to ``most``, equal those ``distance`` later; ``step`` is 1 or -1."""
    out = np.zeros(len(at), np.int64)
    for start in range(0, len(at), rows := max(1, CHUNK // most)):
        part = slice(start, start + rows)
        i = at[part, None] + step * np.arange(most)
        j = i + distance[part, None]
        inside = (i >= 0) & (j < len(words))
        same = inside & (words[np.where(inside, i, 0)] == words[np.where(inside, j, 0)])
        out[part] = np.where(same.all(1), most, same.argmin(1))
    return out


def _block_size(low: int, least: int) -> int:
    """The longest blocks of which every run with a period from ``low`` to ``2 * low - 1`` holds one.

    All words of that block come again one period later in the run.
    """
    periods = {min(max(p, low), 2 * low - 1) for p in (least // 2, (least + 1) // 2)}
    return (min(max(least - p, p) for p in periods) + 1) // 2


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """The runs of at least ``least`` words, as rows (start, length, period) in this order.

    ``words`` has a number from 0 to below its length for each word.
    """
    n = len(words)
    if n < least:
        return np.zeros((0, 3), np.int64)
    order = np.argsort(words, kind="stable")
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    wait = np.full(n, n)
    wait[order[again]] = order[again + 1] - order[again]
    runs: dict[tuple[int, int], int] = {}
    low = 1
    while max(least, 2 * low) <= n:
        size = _block_size(low, least)
        count = (n - low) // size
        # A block has a place in its window only if each of its words comes again by then.
        blocks = np.flatnonzero(wait[:count * size].reshape(count, size).max(1) < 2 * low)
        if len(blocks):
            for start, end, period in _runs_from(words, blocks * size, size, low, runs):
                if end - start >= max(least, 2 * period):
                    # The same stretch has been found before if it has a smaller period.
                    runs.setdefault((start, end), period)
        low *= 2
    found = sorted((start, end - start, period) for (start, end), period in runs.items())
    return np.array(found, np.int64).reshape(-1, 3)


def _runs_from(words: np.ndarray, blocks: np.ndarray, size: int, low: int,
               runs: dict[tuple[int, int], int]) -> Iterator[tuple[int, int, int]]:
    """Equal stretches (start, end, distance) around blocks that come again ``low`` to ``2 * low - 1`` later."""
    n = len(words)
    padded = np.concatenate([words, np.full(2 * low + size, n)])
    width = size + low - 1
    # Up to where the known runs with a period of at most a block reach that have begun by each word.
    reach = np.zeros(n, np.int64)
    for (start, end), period in runs.items():
        if period <= size:
            reach[start] = max(reach[start], end)
    reach = np.maximum.accumulate(reach)
    # Inside such a run, a block comes again only after whole periods: that is the same run.
    blocks = blocks[blocks + 2 * low - 1 + size > reach[blocks]]
    at, distance = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first in range(0, len(blocks), rows := max(1, CHUNK // (2 * width))):
        starts = blocks[first:first + rows]
        row, place = occurrences(words[starts[:, None] + np.arange(size)],
                                 padded[starts[:, None] + low + np.arange(width)])
        start, ahead = starts[row], place + low
        new = start + ahead + size > reach[start]
        start, ahead = start[new], ahead[new]
        same = _equal_ahead(words, start, ahead, size, 1) == size
        at.append(start[same])
        distance.append(ahead[same])
    at, distance = np.concatenate(at), np.concatenate(distance)
    if not len(at):
        return iter(())
    order = np.lexsort((at, distance))
    at, distance = at[order], distance[order]
    # Neighbouring blocks with one distance are one stretch, which ends within a block of them.
    new = np.r_[True, (np.diff(at) != size) | (np.diff(distance) != 0)]
    first, last = np.flatnonzero(new), np.r_[np.flatnonzero(new)[1:], len(at)] - 1
    distance = distance[first]
    start = at[first] - _equal_ahead(words, at[first] - 1, distance, size, -1)
    end = at[last] + size + _equal_ahead(words, at[last] + size, distance, size, 1) + distance
    return zip(start.tolist(), end.tolist(), distance.tolist())


def collapse(words: Sequence[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    if not len(runs):
        return b" ".join(words)
    # Runs are nested or overlap; a word goes if any run drops it.
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([w for w, drops in zip(words, np.cumsum(edges).tolist()) if not drops])


def periodic_runs(docs: DataFrame, text: str | Column = "text", key: str = "doc_id",
                  least: int = LEAST_WORDS) -> DataFrame:
    """Every text's ``n_words``, its ``runs`` of at least ``least`` words and the ``collapsed`` text.

    One row for each document, also for repeated ones, with its ``key``. Runs
    have ``start`` (counted in words from 0), ``length`` and ``period``, and are
    ordered by start, then period. In the collapsed text each run has only its
    first period. Words are split at white space, and the collapsed text has
    single spaces. Null, empty and blank texts have no runs and collapse to
    nothing. A text is never split, so a task needs memory for its longest one.
    """
    def read(text: str) -> tuple[int, list[dict[str, int]], str]:
        words = text.encode("utf-8", "replace").split()
        first: dict[bytes, int] = {}
        codes = np.fromiter(map(first.setdefault, words, range(len(words))), np.int64, len(words))
        runs = find_runs(codes, least)
        listed = [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()]
        return len(words), listed, collapse(words, runs).decode()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_chunks(texts):
                out = pd.DataFrame([read(t) for t in texts[part]], columns=["n_words", "runs", "collapsed"])
                out.insert(0, "key", batch["key"].iloc[part].array)
                yield out

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), whole_text(text).alias("text")).mapInPandas(
        run, f"key {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
             "collapsed string")
