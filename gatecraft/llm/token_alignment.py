"""Which tokens of two tokenizers stand for the same text.

Both token sequences of a text are lists of the byte offsets where tokens end.
The entries of the shorter list are looked up in the longer one by galloping:
exponential steps around the place where an entry should be, then binary
search. Offsets in both lists cut the tokens into groups, and the places found
for neighbouring entries give the range of tokens that each token overlaps.

Two tokens that overlap are linked. How often an id pair is linked in all texts
tells how well the two ids match.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecraft.llm.common import stored, whole_text
from gatecraft.llm.tokens import in_chunks
from gatecraft.llm.vocabularies import ByteLevelVocabulary, PieceVocabulary, Vocabulary

# Characters of text that are aligned at once; a longer text is aligned on its own.
CHUNK_CHARS = 1 << 20
# Id pairs whose counts are broadcast at once: rows of three numbers, under 100 MB.
PAIRS_AT_ONCE = 1_000_000


def gallop(values: np.ndarray, among: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """For each value the index of the first entry of ``among`` that is not below it.

    ``among`` ascends and its last entry is not below any value. The search
    starts at ``guess``.
    """
    low = guess - 1
    move, step = np.flatnonzero((low >= 0) & (among[low] >= values)), 1
    while len(move):
        low[move] = np.maximum(low[move] - step, -1)
        move, step = move[(low[move] >= 0) & (among[low[move]] >= values[move])], 2 * step
    # From here on, the entry at low is below the value.
    high, step = low + 1, 1
    move = np.flatnonzero(among[high] < values)
    while len(move):
        low[move] = high[move]
        high[move] = np.minimum(high[move] + step, len(among) - 1)
        move, step = move[among[high[move]] < values[move]], 2 * step
    move = np.flatnonzero(high - low > 1)
    while len(move):
        middle = (low[move] + high[move]) // 2
        below = among[middle] < values[move]
        low[move[below]], high[move[~below]] = middle[below], middle[~below]
        move = move[high[move] - low[move] > 1]
    return high


class Alignment:
    """The tokens of several texts, aligned. Every text has the same bytes in both lists."""

    def __init__(self, ends: tuple[np.ndarray, np.ndarray], counts: tuple[np.ndarray, np.ndarray]):
        """``ends``: where tokens end in all texts joined; ``counts``: tokens of each text."""
        short = int(len(ends[1]) < len(ends[0]))
        own, other = ends[short], ends[1 - short]
        n_own, n_other = counts[short], counts[1 - short]
        text = np.repeat(np.arange(len(n_own)), n_own)
        first_own, first_other = np.cumsum(n_own) - n_own, np.cumsum(n_other) - n_other
        guess = first_other[text] + (np.arange(len(own)) - first_own[text]) * n_other[text] // np.maximum(n_own[text], 1)
        last = gallop(own, other, guess) if len(own) else np.zeros(0, np.int64)
        common = other[last] == own
        # A token overlaps from where the one before it ended up to its own end.
        start = np.zeros(len(own), np.int64)
        start[1:] = last[:-1] + common[:-1]
        n_links = last - start + 1
        at = np.repeat(np.arange(len(own)), n_links)
        to = np.arange(len(at)) + np.repeat(start - np.cumsum(n_links) + n_links, n_links)
        groups = np.flatnonzero(common), last[common]
        self.links = (to, at) if short else (at, to)
        self.group_ends = groups[::-1] if short else groups


def _written(tokens: tuple[np.ndarray, np.ndarray], counts: tuple[np.ndarray, np.ndarray],
             ends: tuple[np.ndarray, np.ndarray], names: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """The groups of each text in the form ``a1,a2|b1;a3|b2,b3``."""
    sizes = [np.diff(e, prepend=-1) for e in ends]
    group = [np.repeat(np.arange(len(s)), s) for s in sizes]
    out = np.empty(len(tokens[0]) + len(tokens[1]), object)
    # Tokens of the first tokenizer follow those of the second in all groups before their own.
    out[np.arange(len(tokens[0])) + (ends[1] + 1 - sizes[1])[group[0]]] = names[0][tokens[0] + _marked(tokens[0], ends[0], names[0])]
    out[np.arange(len(tokens[1])) + (ends[0] + 1)[group[1]]] = names[1][tokens[1] + _marked(tokens[1], ends[1], names[1])]
    edges = np.r_[0, np.cumsum(counts[0] + counts[1])].tolist()
    return ["".join(out[a:b].tolist())[:-1] for a, b in zip(edges, edges[1:])]


def _marked(tokens: np.ndarray, ends: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Where in ``names`` the names of tokens that end a group begin; 0 for the others."""
    shift = np.zeros(len(tokens), np.int64)
    shift[ends] = len(names) // 2
    return shift


def _names(size: int, end: str) -> np.ndarray:
    """Every id followed by a comma, then every id followed by ``end``."""
    return np.array([f"{i}{mark}" for mark in (",", end) for i in range(size)], object)


def _lossless(vocabulary: Vocabulary, tokens: np.ndarray, counts: np.ndarray, wanted: list[bytes]) -> np.ndarray:
    """Which texts' tokens have exactly the bytes of the text."""
    pieces = vocabulary.pieces[tokens].tolist()
    ends = np.r_[0, np.cumsum(vocabulary.lengths[tokens])][np.cumsum(counts)]
    if (ends == np.cumsum([len(w) for w in wanted])).all() and b"".join(pieces) == b"".join(wanted):
        return np.ones(len(wanted), bool)
    edges = np.r_[0, np.cumsum(counts)].tolist()
    return np.array([b"".join(pieces[a:b]) == w for a, b, w in zip(edges, edges[1:], wanted)], bool)


def align_texts(texts: list[str], first: Vocabulary, second: Vocabulary,
                names: tuple[np.ndarray, np.ndarray]) -> pd.DataFrame:
    """``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``pairs`` and ``times`` of each text."""
    wanted = [b" " + t.encode("utf-8", "replace") for t in texts]
    good = np.array([bool(t) for t in texts], bool)
    while True:
        kept = np.flatnonzero(good)
        own = [texts[i] for i in kept]
        found = [v.encode(own) for v in (first, second)]
        same = np.ones(len(own), bool)
        for v, (tokens, counts) in zip((first, second), found):
            same &= _lossless(v, tokens, counts, [wanted[i] for i in kept])
        if same.all():
            break
        # Tokens that lose bytes can't be aligned: such a text has none.
        good[kept[~same]] = False
    tokens, counts = zip(*found)
    ends = tuple(np.cumsum(v.lengths[t]) for v, t in zip((first, second), tokens))
    aligned = Alignment(ends, counts)
    edges = np.cumsum(counts[0])

    def per_text(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, edges), prepend=0)

    a, b = aligned.links
    width = len(second.pieces)
    text = np.repeat(np.arange(len(own)), counts[0])[a]
    linked, times = np.unique((text * len(first.pieces) + tokens[0][a]) * width + tokens[1][b], return_counts=True)
    text, pair = np.divmod(linked, len(first.pieces) * width)
    cuts = np.searchsorted(text, np.arange(1, len(own)))
    out = pd.DataFrame({
        "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups": "",
        "pairs": [np.zeros(0, np.int64)] * len(texts), "times": [np.zeros(0, np.int64)] * len(texts)})
    if len(own):
        values = {"n_a": counts[0], "n_b": counts[1], "n_groups": per_text(aligned.group_ends[0]),
                  "n_links": np.bincount(np.repeat(np.arange(len(own)), counts[0])[a], minlength=len(own)),
                  "groups": _written(tokens, counts, aligned.group_ends, names),
                  "pairs": np.split(pair, cuts), "times": np.split(times, cuts)}
        for name, column in values.items():
            whole = out[name].to_numpy(copy=True)
            whole[kept] = pd.Series(column).to_numpy()
            out[name] = whole
    return out


def align(docs: DataFrame, byte_level_file: str, piece_file: str, text: str = "text",
          key: str = "doc_id") -> DataFrame:
    """The aligned tokens of every text by two tokenizers, a (byte-level) and b (pieces).

    One row for each document, also for repeated ones: ``key``; ``n_a`` and
    ``n_b`` tokens; ``n_groups``; ``groups`` in the form ``a1,a2|b1;a3|b2,b3``;
    ``n_links``; ``pairs``, the linked id pairs in ascending order, each as
    ``a * size of b's vocabulary + b``; and ``times``, how often each is linked.
    Both tokenizers read the text with one space before it. Null and empty texts
    have no tokens, nor have texts whose tokens do not give back all their bytes.
    The driver reads the two files.
    """
    contents = Path(byte_level_file).read_bytes(), Path(piece_file).read_bytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = ByteLevelVocabulary(contents[0]), PieceVocabulary(contents[1])
        names = _names(len(first.pieces), "|"), _names(len(second.pieces), ";")
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_chunks(texts, CHUNK_CHARS):
                out = align_texts(texts[part], first, second, names)
                out.insert(0, "key", batch["key"].iloc[part].array)
                yield out

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), whole_text(text).alias("text")).mapInPandas(
        run, f"key {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
             "pairs array<bigint>, times array<bigint>")


def rate_links(aligned: DataFrame, piece_file: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``pairs`` and ``times``.

    A link counts as often as its id pair is linked in all texts. ``count_sum``
    adds this up over a text's links; ``n_best`` are the links whose count is
    the highest of any pair with the same second id. There are at most as many
    pairs as two vocabularies allow, however many texts there are; their counts
    are joined in blocks of bounded size, so no text's links are shuffled.
    """
    width = len(PieceVocabulary(Path(piece_file).read_bytes()).pieces)
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = stored(links.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts")
    highest = counts.groupBy((F.col("pair") % width).alias("b")).agg(F.max("count").alias("highest"))
    rated = stored(counts.join(highest, F.col("pair") % width == F.col("b")).select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pair-ratings")
    blocks = max(1, -(-rated.count() // pairs_at_once))
    found = None
    for block in range(blocks):
        own = rated if blocks == 1 else rated.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block)
        part = links.join(F.broadcast(own), "pair").groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("count")).alias("count_sum"))
        found = part if found is None else found.union(part)
    sums = found.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_best", "count_sum")))
    return rows.join(sums, "row", "left").select(
        *kept, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")))
