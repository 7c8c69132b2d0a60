"""Find documents that hold passages of a benchmark, also slightly reworded ones.

Benchmark items and document passages are compared as TF-IDF vectors in a
latent space, found by a randomised singular value decomposition of the
benchmark's passages. Long items consist of several passages, and each passage is
compared with windows of about its own length. Similar passages are then checked
word by word: the item's words must appear in order (longest common subsequence),
and so must the words of its answer.

The latent space of a block of items has as many dimensions as the block has
passages. So the space spans every one of them, and no item is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecraft.llm.common import stored, whole_text
from gatecraft.llm.tokens import in_chunks, word_hashes

RANK = 256
# Blocks that one pass over the documents searches for. A block takes a few megabytes.
BLOCKS_AT_ONCE = 16
WINDOWS = (8, 16, 32)
STEPS = 4
# Low, as the word check decides: a reworded item may lack its most telling words.
MIN_COSINE = 0.25
WINDOWS_AT_ONCE = 1024
MIN_COMMON = 0.6
MIN_ANSWER = 0.6


@dataclass(frozen=True)
class Passages:
    """The passages that are compared with windows of ``width`` words.

    ``peaks`` has the highest weight of each word in any of them.
    """

    width: int
    items: np.ndarray
    vectors: np.ndarray
    peaks: np.ndarray


@dataclass(frozen=True)
class Block:
    """Items of the benchmark, with all that is needed to search for them."""

    ids: list
    words: list[np.ndarray]
    answers: list[int]
    vocabulary: np.ndarray
    weights: np.ndarray
    other: float
    space: np.ndarray
    passages: list[Passages]


def plain(text: str | Column) -> Column:
    """The text's letters and digits in lower case, with one space for everything else."""
    return F.lower(F.regexp_replace(whole_text(text), r"[^\p{L}\p{N}]+", " "))


def answer(text: str | Column) -> Column:
    """What counts as an item's answer: its last sentence or line."""
    parts = F.split(whole_text(text), r"(?<=[.!?:])\s+|\n")
    return F.get(F.reverse(F.filter(parts, lambda x: x.rlike(r"[\p{L}\p{N}]"))), F.lit(0))


def document_frequencies(docs: DataFrame, text: str, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each word hash of ``vocabulary`` (sorted) occurs, and how many there are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            texts = batch["text"].tolist()
            n += len(texts)
            for part in in_chunks(texts):
                hashes, starts = word_hashes(texts[part])
                at, known = _lookup(hashes, vocabulary)
                doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[known]
                once = np.unique(doc * len(vocabulary) + at[known])
                found += np.bincount(once % len(vocabulary), minlength=len(vocabulary))
        at = np.flatnonzero(found)
        yield pd.DataFrame({"word": np.r_[-1, at], "n": np.r_[n, found[at]]})

    rows = (docs.select(plain(text).alias("text")).mapInPandas(count, "word bigint, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(len(vocabulary) + 1, np.int64)
    out[rows["word"].to_numpy()] = rows["n"].to_numpy()
    return out[:-1], int(out[-1])


def _lookup(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``hashes`` in the sorted ``vocabulary``, and which of them are there."""
    bits = np.uint64(44)
    maybe = np.zeros(1 << 20, bool)
    maybe[vocabulary >> bits] = True
    at = np.zeros(len(hashes), np.int64)
    likely = np.flatnonzero(maybe[hashes >> bits])
    at[likely] = np.minimum(np.searchsorted(vocabulary, hashes[likely]), len(vocabulary) - 1)
    known = np.zeros(len(hashes), bool)
    known[likely] = vocabulary[at[likely]] == hashes[likely]
    return at, known


def latent_space(passages: DataFrame, width: int, rank: int, seed: int = 0) -> np.ndarray:
    """The leading right singular vectors (``width`` x ``rank``) of a sparse matrix.

    ``passages`` has one row of the matrix per row: arrays ``at`` and ``value``.
    Each task multiplies its own rows and returns a sketch of at most ``width`` x
    ``rank`` numbers, which the driver adds up.
    """
    def product(right: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(right)
            for batch in batches:
                for at, value in zip(batch["at"], batch["value"]):
                    total[at] += np.outer(value, value @ right[at])
            used = np.flatnonzero(total.any(axis=1))
            if len(used):
                yield pd.DataFrame({"at": used, "value": list(total[used])})

        out = np.zeros_like(right)
        for part in passages.mapInPandas(partial, "at bigint, value array<double>").toLocalIterator():
            out[part["at"]] += part["value"]
        return out

    rank = min(rank, width)
    basis, _ = np.linalg.qr(product(np.random.default_rng(seed).standard_normal((width, rank))))
    _, vectors = np.linalg.eigh(basis.T @ product(basis))
    return basis @ vectors[:, ::-1]


def n_passages(n_words: int) -> int:
    """Into how many passages an item is split."""
    return -(-n_words // WINDOWS[-1])


def _blocks(docs: DataFrame, text: str, parts: list[list]) -> list[Block]:
    """A block for each part of the items; one pass counts the words of all."""
    vocabulary = np.unique(word_hashes([r["text"] for rows in parts for r in rows])[0])
    seen, n = document_frequencies(docs, text, vocabulary)
    return [_block(docs.sparkSession, rows, vocabulary, seen, n) for rows in parts]


def _block(spark: SparkSession, rows: list, known: np.ndarray, frequencies: np.ndarray, n: int) -> Block:
    """``frequencies`` has the number of documents, of ``n``, with each word of ``known``."""
    hashes, starts = word_hashes([r["text"] for r in rows])
    words = [hashes[a:b] for a, b in zip(starts, starts[1:])]
    vocabulary = np.unique(hashes)
    seen = frequencies[np.searchsorted(known, vocabulary)]
    # Squared, so that the many common words don't hide the few telling ones.
    weights = (np.log((n + 1) / (seen + 1)) + 0.1) ** 2
    parts = [(i, part) for i, w in enumerate(words) for part in np.array_split(w, n_passages(len(w)))]
    vectors = [np.unique(np.searchsorted(vocabulary, part), return_counts=True) for _, part in parts]
    vectors = [(at, count * weights[at]) for at, count in vectors]
    vectors = [(at, value / np.linalg.norm(value)) for at, value in vectors]
    matrix = spark.createDataFrame(
        [(at.tolist(), value.tolist()) for at, value in vectors], "at array<bigint>, value array<double>").coalesce(4)
    space = latent_space(matrix, len(vocabulary), len(parts))
    latent = np.stack([value @ space[at] for at, value in vectors])
    latent = (latent / np.linalg.norm(latent, axis=1, keepdims=True)).astype(np.float32)
    widths = np.array([next(w for w in WINDOWS if len(part) <= w) for _, part in parts])
    passages = []
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        peaks = np.zeros(len(vocabulary))
        for i in own:
            at, value = vectors[i]
            peaks[at] = np.maximum(peaks[at], value)
        passages.append(Passages(width, np.array([parts[i][0] for i in own]), latent[own], peaks))
    return Block([r["id"] for r in rows], words, [len(r["answer"].split()) for r in rows], vocabulary,
                 weights, float(np.median(weights)), space.astype(np.float32), passages)


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """The length of the longest common subsequence of two word sequences."""
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    free = full
    for w in text.tolist():
        met = free & places.get(w, 0)
        free = ((free + met) | (free - met)) & full
    return len(item) - free.bit_count()


def _similar(at: np.ndarray, known: np.ndarray, weight: np.ndarray, starts: np.ndarray, block: Block,
             passages: Passages) -> Iterator[tuple]:
    """(document, first word, end, item, cosine) for all windows that are similar to a passage."""
    energy = np.r_[0, np.cumsum(weight ** 2)]
    highest = np.r_[0, np.cumsum(np.where(known, weight * passages.peaks[at], 0))]
    sizes = np.diff(starts)
    width, step = passages.width, passages.width // STEPS
    # The last window of a text can be shorter.
    counts = -(-np.maximum(sizes - width, 0) // step) + (sizes > 0)
    doc = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    low = starts[doc] + nth * step
    high = np.minimum(low + width, starts[doc + 1])
    norm = np.sqrt(energy[high] - energy[low])
    # No passage is more similar than one that had the highest weight of every word.
    near = np.flatnonzero(highest[high] - highest[low] >= MIN_COSINE * norm)
    for first in range(0, len(near), WINDOWS_AT_ONCE):
        some = near[first:first + WINDOWS_AT_ONCE]
        places = np.minimum(low[some, None] + np.arange(width), len(at) - 1)
        inside = known[places] & (low[some, None] + np.arange(width) < high[some, None])
        # Every window has a known word, as its bound is above zero.
        begins = np.r_[0, np.cumsum(inside.sum(axis=1))[:-1]]
        own = places[inside]
        vectors = np.add.reduceat(weight[own, None].astype(np.float32) * block.space[at[own]], begins)
        cosines = vectors @ passages.vectors.T / norm[some, None]
        for i, j in zip(*np.nonzero(cosines >= MIN_COSINE)):
            w = some[i]
            yield int(doc[w]), int(low[w]), int(high[w]), int(passages.items[j]), float(cosines[i, j])


def _matches(hashes: np.ndarray, starts: np.ndarray, block: Block) -> Iterator[tuple]:
    """(document, item, cosine, common share, answer share) for all items found in the texts.

    An item that is found several times in a text is reported where it is most similar.
    """
    if not len(hashes):
        return
    at, known = _lookup(hashes, block.vocabulary)
    weight = np.where(known, block.weights[at], block.other)
    best: dict[tuple[int, int], tuple] = {}
    for passages in block.passages:
        for doc, a, b, j, cosine in _similar(at, known, weight, starts, block, passages):
            if (doc, j) in best and best[doc, j][0] >= cosine:
                continue
            item = block.words[j]
            region = hashes[max(starts[doc], a - len(item)):min(starts[doc + 1], b + len(item))]
            share = common_words(item, region) / len(item)
            if share < MIN_COMMON:
                continue
            last = item[len(item) - block.answers[j]:] if block.answers[j] else item
            found = common_words(last, region) / len(last)
            if found >= MIN_ANSWER:
                best[doc, j] = cosine, share, found
    for (doc, j), values in best.items():
        yield doc, j, *values


def leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
          item_text: str = "text", item_key: str = "item_id", rank: int = RANK) -> DataFrame:
    """Which documents hold which benchmark items.

    Returns ``id`` (hash of key and text), ``key``, ``item``, ``cosine``, ``common`` and
    ``answer`` (the shares of the item's and of its answer's words found in
    order). Items and documents without words match nothing. Repeated rows are
    reported as often as they come.

    The benchmark is the stated set of queries: its items go to the tasks in
    blocks of about ``rank`` passages. One pass over the documents counts the
    words of several blocks, and another one searches for them.
    """
    items = benchmark.select(
        F.col(item_key).alias("id"), plain(item_text).alias("text"),
        plain(answer(item_text)).alias("answer")).where(F.trim("text") != "").distinct()
    schema = docs.select(F.xxhash64(F.col(key), whole_text(text)).alias("id"), F.col(key).alias("key"))
    kinds = dict(schema.dtypes) | dict(items.select(F.col("id").alias("item")).dtypes)
    out = (f"id bigint, key {kinds['key']}, item {kinds['item']}, cosine double, common double,"
           " answer double")

    def search(blocks: list[Block]) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts = batch["text"].tolist()
                for part in in_chunks(texts):
                    hashed = word_hashes(texts[part])
                    hits = [(doc, block.ids[item], *values) for block in blocks
                            for doc, item, *values in _matches(*hashed, block)]
                    at = [part.start + h[0] for h in hits]
                    yield pd.DataFrame({
                        "id": batch["id"].iloc[at].tolist(), "key": batch["key"].iloc[at].tolist(),
                        "item": [h[1] for h in hits],
                        "cosine": [h[2] for h in hits], "common": [h[3] for h in hits],
                        "answer": [h[4] for h in hits]})

        return docs.select(
            F.xxhash64(F.col(key), whole_text(text)).alias("id"), F.col(key).alias("key"),
            plain(text).alias("text")).mapInPandas(run, out)

    found: list[DataFrame] = []
    parts: list[list] = [[]]
    size = 0
    for row in items.toLocalIterator():
        if size >= rank:
            if len(parts) == BLOCKS_AT_ONCE:
                found.append(search(_blocks(docs, text, parts)))
                parts = []
            parts.append([])
            size = 0
        parts[-1].append(row)
        size += n_passages(len(row["text"].split()))
    if parts[-1]:
        found.append(search(_blocks(docs, text, parts)))
    if not found:
        return docs.sparkSession.createDataFrame([], out)
    return stored(reduce(DataFrame.union, found), "benchmark-leaks")


def clean_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                    **options) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    found = leaks(docs, benchmark, text, key, **options).select("id").distinct()
    return docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(key), whole_text(text)).alias("id")).join(
        stored(found, "leaky-documents"), "id", "left_anti").select("doc.*")
