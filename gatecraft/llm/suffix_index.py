"""Remove passages that an earlier document holds already, with a family of suffix arrays.

The arrays hold a sample of all places in the texts. Of the places in a string of
the matched length, the one whose next bytes have the smallest hash is chosen. So
two equal strings have the same place chosen, and meet in the array. Each place
stands for the stretch of all strings that chose it.

1. Texts are kept in chunks. Every chunk sends hashes of its places and stretches,
   packed by range of hash. A range tells the chunk which stretches a smaller document
   has as a whole, and which only share their place with another document.
2. Only the latter have their text put into suffix arrays. Documents come in
   batches. The array of a batch is scanned against those of earlier batches for
   long common strings, and then joins them. Arrays of equal size are merged, so
   there are only as many as the number of batches has binary digits.

Stretches are compared by at least 64 bits of hash, and by more the larger the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from gatecraft.llm.common import BATCH_BYTES, CLEAN_SHUFFLES, stored, whole_text
from gatecraft.llm.tokens import in_chunks, mixed, prefix_sums
from gatecraft.session import settings, temporary_dir

MATCH = 50
# Bytes that are hashed to choose a place.
SEED = 20
# Bytes of text whose hashes fit in a processor's cache, and that a chunk has.
CACHED, CHUNK = 1 << 17, 1 << 23
# Bytes after which a task is sent no further chunk at once.
FEW_CHUNKS = 1 << 20
# Bytes of text whose places one range of hashes has.
RANGE_BYTES = 1 << 23
# Places with more different stretches than this are compared string by string, over all tasks.
HOT = 100_000
PLACE_BITS = np.uint64(36)
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)
LAST_KEY = (1 << 63) - 1
TEXTS = "doc binary, id binary, size binary, texts binary"
ASKED = "part bigint, id binary, doc binary, n binary, marks binary"
ANSWER = "id bigint, covered binary, contested binary"
PLACE = "key bigint, doc bigint, id bigint, at binary, bytes binary, first bigint, end bigint"
PLACE_COLUMNS = ["key", "doc", "id", "at", "bytes", "first", "end"]
SPAN = "id bigint, first bigint, end bigint"


def _hashes(data: np.ndarray, starts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Hashes of the strings of ``size`` bytes at ``starts``."""
    sums, down = prefix_sums(data)
    return mixed((sums[starts + size] - sums[starts]) * down[starts])


def sampled_places(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen places of joined texts that begin at ``starts`` (the last entry is the end).

    Returns the hash of each place's next bytes, and the first byte and the end
    of the stretch whose strings chose the place.
    """
    none = np.zeros(0, np.int64)
    if len(data) < MATCH:
        return none.astype(np.uint64), none, none
    hashes = _hashes(data, np.arange(len(data) - SEED + 1), SEED)
    # The smallest hash wins, then the first place.
    least = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    span, width = MATCH - SEED + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    chosen = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    inside = np.ones(len(chosen), bool)
    for end in starts[1:-1]:
        inside[max(end - MATCH + 1, 0):end] = False
    at = np.flatnonzero(inside)
    if not len(at):
        return none.astype(np.uint64), none, none
    new = np.flatnonzero(np.r_[True, (np.diff(chosen[at]) != 0) | (np.diff(at) != 1)])
    last = np.r_[new[1:], len(at)] - 1
    return hashes[chosen[at[new]]], at[new], at[last] + MATCH


def covered(key: np.ndarray, doc: np.ndarray, size: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Which strings of the stretches in ``data`` are also in a stretch of a smaller document.

    Returns the row of each run of such strings, with its first byte and end within the row.
    """
    begin = np.cumsum(size) - size
    count = size - MATCH + 1
    row = np.repeat(np.arange(len(size)), count)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    string = _hashes(data, begin[row] + offset, MATCH) ^ mixed(key.view(np.uint64))[row]
    order = np.lexsort((doc[row], string))
    first = np.r_[True, string[order][1:] != string[order][:-1]]
    least = doc[row[order]][np.flatnonzero(first)][np.cumsum(first) - 1]
    hit = np.zeros(len(row), bool)
    hit[order] = doc[row[order]] > least
    at = np.flatnonzero(hit)
    new = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(row[at]) != 0)]) if len(at) else at
    last = np.r_[new[1:], len(at)] - 1 if len(at) else at
    return row[at[new]], offset[at[new]], offset[at[last]] + MATCH


def _places(coded: list[bytes]) -> tuple[np.ndarray, ...]:
    """The chosen places of all texts: hash, number of the text, first byte and end of the stretch, and its mark.

    The mark joins half of the place's hash with a hash of the whole stretch.
    """
    out = []
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))
    for part in in_chunks(coded, CACHED):
        starts = np.r_[0, np.cumsum(sizes[part])]
        data = np.frombuffer(b"".join(coded[part]), np.uint8)
        key, first, end = sampled_places(data, starts)
        whole = _hashes(data, first, end - first) + (end - first).astype(np.uint64)
        text = np.searchsorted(starts, first, "right") - 1
        out.append((key, text + part.start, first - starts[text], end - starts[text], key << HALF | whole & LOW))
    return tuple(map(np.concatenate, zip(*out)))


def joined_spans(row_id: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same bytes of every text in as few spans as possible."""
    if not len(first):
        return row_id, first, end
    order = np.lexsort((first, row_id))
    row_id, first, end = row_id[order], first[order], end[order]
    # Ends of later texts are raised above those of earlier ones.
    text = np.cumsum(np.r_[False, row_id[1:] != row_id[:-1]]) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + text)
    new = np.flatnonzero(np.r_[True, (first + text)[1:] > reach[:-1]])
    last = np.r_[new[1:], len(first)] - 1
    return row_id[new], first[new], (reach - text)[last]


def _in_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The texts in chunks; ``doc``, ``id`` and ``size`` (bytes) have an entry for each text."""
    for batch in batches:
        texts = batch["text"].tolist()
        for part in in_chunks(texts, CHUNK):
            coded = [t.encode("utf-8", "replace") for t in texts[part]]
            yield pd.DataFrame({
                "doc": [batch["doc"].to_numpy(np.int64)[part].tobytes()],
                "id": [batch["id"].to_numpy(np.int64)[part].tobytes()],
                "size": [np.fromiter(map(len, coded), np.int64, len(coded)).tobytes()],
                "texts": [zlib.compress(b"".join(coded), 1)]})


class _Chunk:
    """The texts of a chunk and their chosen places.

    ``copied`` tells the places whose stretch a smaller document of the chunk has. ``asking``
    has one place for each different stretch, in its smallest document.
    """

    def __init__(self, row: tuple) -> None:
        self.doc, self.id, size = (np.frombuffer(x, np.int64) for x in (row.doc, row.id, row.size))
        data = zlib.decompress(row.texts)
        self.coded = [data[end - n:end] for n, end in zip(size.tolist(), np.cumsum(size).tolist())]
        self.key, self.text, self.first, self.end, self.mark = _places(self.coded)
        doc = self.doc[self.text]
        order = np.lexsort((doc, self.mark))
        new = np.r_[True, np.diff(self.mark[order]) != 0][:len(order)]
        self.asking = order[new]
        self.copied = np.zeros(len(order), bool)
        self.copied[order] = doc[order] > doc[self.asking][np.cumsum(new) - 1]


def _ask(parts: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Pack the marks of each chunk's stretches by range; ``id`` is the number of the chunk."""
    def asked(row: tuple) -> pd.DataFrame:
        found, rows = _Chunk(row), []
        # Chosen places have small hashes, so these are mixed again for ranges of equal size.
        where = ((mixed(found.key[found.asking]) >> HALF) * np.uint64(parts) >> HALF).astype(np.int64)
        order = np.lexsort((found.text[found.asking], where))
        where, sent = where[order], found.asking[order]
        cuts = np.flatnonzero(np.diff(where)) + 1
        for part, at in zip(where[np.r_[0, cuts][:len(where)]], np.split(sent, cuts)):
            new = np.flatnonzero(np.r_[True, np.diff(found.text[at]) != 0])
            rows.append((part, np.full(len(new), row.chunk, np.int64).tobytes(),
                         found.doc[found.text[at[new]]].tobytes(),
                         np.diff(np.r_[new, len(at)]).astype(np.uint32).tobytes(), found.mark[at].tobytes()))
        return pd.DataFrame(rows, columns=["part", "id", "doc", "n", "marks"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from map(asked, batch.itertuples())
    return run


def _stretches(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive stretches of 8-byte numbers, packed without a Python object for each."""
    offsets = (8 * np.r_[0, ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(numbers.tobytes())])


def _answer(asked: pa.Table) -> pa.Table:
    """For each ``id``, its marks in a range that a smaller document has, and those to be compared by text."""
    n, mark = (np.frombuffer(b"".join(asked[c].to_pylist()), kind)
               for c, kind in (("n", np.uint32), ("marks", np.uint64)))
    row_id, doc = (np.repeat(np.frombuffer(b"".join(asked[c].to_pylist()), np.int64), n) for c in ("id", "doc"))
    order = np.lexsort((doc, mark))
    row_id, doc, mark = row_id[order], doc[order], mark[order]
    new = np.r_[True, mark[1:] != mark[:-1]]
    covered = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    place = np.r_[True, np.diff(mark >> HALF) != 0]
    first = np.flatnonzero(place)
    # Texts are compared where several documents have a place in different stretches.
    differ = (np.minimum.reduceat(doc, first) < np.maximum.reduceat(doc, first)) & np.logical_or.reduceat(
        new & ~place, first)
    keep = np.flatnonzero(covered | differ[np.cumsum(place) - 1])
    keep = keep[np.argsort(row_id[keep], kind="stable")]
    row_id, mark, covered = row_id[keep], mark[keep], covered[keep]
    end = np.flatnonzero(np.r_[row_id[1:] != row_id[:-1], True][:len(row_id)]) + 1
    n_covered = np.cumsum(covered)[end - 1]
    return pa.table([pa.array(row_id[end - 1], pa.int64()), _stretches(mark[covered], n_covered),
                     _stretches(mark[~covered], end - n_covered)], ["id", "covered", "contested"])


def _compare_or_cover(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stretches to compare, with their text, and spans known to be in a smaller document."""
    def of(row: tuple) -> Iterator[pd.DataFrame]:
        found = _Chunk(row)
        text, first, end, mark = found.text, found.first, found.end, found.mark
        told, contested = (np.isin(mark, np.frombuffer(b"".join(x), np.uint64)) for x in (row.covered, row.contested))
        covered = found.copied | told
        row_id, begin, stop = joined_spans(found.id[text[covered]], first[covered], end[covered])
        yield pd.DataFrame({"id": row_id, "first": begin, "end": stop}).reindex(columns=PLACE_COLUMNS)
        at = np.flatnonzero(contested & ~covered)
        at = at[np.lexsort((first[at], mark[at], text[at]))]
        new = np.flatnonzero(np.r_[True, (np.diff(mark[at]) != 0) | (np.diff(text[at]) != 0)][:len(at)])
        places, lead = first[at].tobytes(), at[new]
        yield pd.DataFrame({
            "key": found.key[lead].view(np.int64), "doc": found.doc[text[lead]], "id": found.id[text[lead]],
            "at": [places[8 * a:8 * b] for a, b in zip(new, [*new[1:], len(at)])],
            "bytes": [found.coded[t][a:b] for t, a, b in zip(text[lead], first[lead], end[lead])],
        }).reindex(columns=PLACE_COLUMNS)

    for batch in batches:
        for row in batch.itertuples():
            yield from of(row)


@F.pandas_udf(BinaryType())
def _packed(texts: pd.Series) -> pd.Series:
    """Texts in UTF-8, compressed for their way through a shuffle."""
    return texts.map(lambda t: zlib.compress(t.encode("utf-8", "replace"), 1))


def _with_id(docs: DataFrame, text: str, key: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(LAST_KEY)).alias("doc"), F.col(key).alias("key"),
                       F.xxhash64(F.col(key), whole_text(text)).alias("id"), whole_text(text).alias("text"))


def shared_places(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The places that must be compared by text, and as rows without ``key`` the spans known to be copies.

    ``at`` packs the 8-byte positions in the text at which the stretch ``bytes`` begins.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    spark = docs.sparkSession
    with temporary_dir(spark, "shared-marks") as folder:
        with settings(spark, {BATCH_BYTES: str(CHUNK)}):
            _with_id(docs, text, key).select("doc", "id", "text").mapInPandas(_in_chunks, TEXTS).withColumn(
                "chunk", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
        chunks = spark.read.schema(f"{TEXTS}, chunk bigint").parquet(f"{folder}/texts")
        with settings(spark, CLEAN_SHUFFLES | {BATCH_BYTES: str(FEW_CHUNKS)}):
            chunks.mapInPandas(_ask(1 + size // RANGE_BYTES), ASKED).groupBy("part").applyInArrow(
                _answer, ANSWER).write.parquet(f"{folder}/answers")
        answers = spark.read.schema(ANSWER).parquet(f"{folder}/answers").groupBy(F.col("id").alias("chunk")).agg(
            *(F.collect_list(c).alias(c) for c in ("covered", "contested")))
        # Few chunks for each task, as a task holds all of its own.
        told = chunks.repartition(1 + size // CHUNK, "chunk").join(answers, "chunk", "left").withColumns({
            c: F.coalesce(c, F.array().cast("array<binary>")) for c in ("covered", "contested")})
        return stored(told.mapInPandas(_compare_or_cover, PLACE), "shared-places", FEW_CHUNKS)


def _at_places(rows: pd.DataFrame, row: np.ndarray, first: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """Spans within stretches as spans of the texts, at every position of the stretch."""
    at = rows["at"].to_numpy()[row]
    n = np.fromiter(map(len, at), np.int64, len(at)) // 8
    start = np.frombuffer(b"".join(at), np.int64)
    spans = joined_spans(np.repeat(rows["id"].to_numpy(np.int64)[row], n), start + np.repeat(first, n),
                         start + np.repeat(end, n))
    return pd.DataFrame(dict(zip(("id", "first", "end"), spans)))


def _scan(places: DataFrame) -> DataFrame:
    """Compare the stretches at equal places; returns id, first and end of what a smaller document holds.

    ``places`` has a column ``fresh``; only such rows are reported.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            key = held["key"].to_numpy()
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if cut:
                yield found(held[:cut])
                held = held[cut:]
        if held is not None and len(held):
            yield found(held)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        data = rows["bytes"].tolist()
        row, first, end = covered(
            rows["key"].to_numpy(np.int64), rows["doc"].to_numpy(np.int64),
            np.fromiter(map(len, data), np.int64, len(data)), np.frombuffer(b"".join(data), np.uint8))
        keep = rows["fresh"].to_numpy(bool)[row]
        return _at_places(rows, row[keep], first[keep], end[keep])

    return places.repartition("key").sortWithinPartitions("key").mapInPandas(run, SPAN)


def _scan_strings(places: DataFrame) -> DataFrame:
    """As ``_scan``, but each string finds its smallest document by a grouped minimum over all tasks."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            size = rows["bytes"].map(len).to_numpy(np.int64)
            count = size - MATCH + 1
            row = np.repeat(np.arange(len(rows)), count)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
            string = _hashes(data, (np.cumsum(size) - size)[row] + offset, MATCH)
            yield pd.DataFrame({"string": string.view(np.int64), "offset": offset}).join(
                rows[["doc", "id", "at", "fresh"]].iloc[row].reset_index(drop=True))

    def back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            offset = rows["offset"].to_numpy(np.int64)
            yield _at_places(rows, np.arange(len(rows)), offset, offset + MATCH)

    strings = places.mapInPandas(
        run, "string bigint, offset bigint, doc bigint, id bigint, at binary, fresh boolean")
    least = strings.groupBy("string").agg(F.min("doc").alias("least"))
    return strings.where("fresh").join(least, "string").where("doc > least").mapInPandas(back, SPAN)


class SuffixIndex:
    """The suffix arrays of all batches so far, the largest first."""

    def __init__(self, hot: int = HOT) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.hot = hot

    def add(self, places: DataFrame) -> DataFrame:
        """Add a batch of ``shared_places`` and find the bytes that a smaller document holds.

        The documents of a batch must not be smaller than those of earlier ones.
        Returns ``id`` (hash of key and text), ``first`` and ``end``.
        """
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (n, a), (_, b) = self.levels.pop(), self.levels.pop()
            merged = a.union(b).repartitionByRange("key").sortWithinPartitions("key")
            self.levels.append((2 * n, stored(merged, "suffix-level")))
        rows = reduce(DataFrame.union, (level.withColumn("fresh", F.lit(False)) for _, level in self.levels),
                      places.withColumn("fresh", F.lit(True)))
        self.levels.append((1, places))
        hot = stored(rows.groupBy("key").count().where(F.col("count") > self.hot).select("key"), "hot-places")
        if hot.isEmpty():
            return _scan(rows)
        return _scan(rows.join(hot, "key", "left_anti")).union(_scan_strings(rows.join(hot, "key", "left_semi")))


def _without(text: Column, spans: Column) -> Column:
    """The packed text's bytes outside of ``spans``, with their number and that of the removed runs."""

    @F.pandas_udf("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    def of(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        out = []
        for t, cut in zip(texts, cuts):
            data, kept, at, removed, runs = zlib.decompress(t), [], 0, 0, 0
            for first, end in sorted((c["first"], c["end"]) for c in cut) if cut is not None else ():
                if first > at or not runs:
                    kept.append(data[at:first])
                    at, runs = first, runs + 1
                removed += max(end - at, 0)
                at = max(at, end)
            out.append((b"".join([*kept, data[at:]]), len(data), removed, runs))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return of(text, spans)


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", batches: int = 3,
                   hot: int = HOT) -> DataFrame:
    """Remove every byte in a string of 50 bytes that also starts in a document with a smaller key.

    Returns ``key``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans``. Matches stay within a text. A null text is empty. Rows with equal keys
    do not count as earlier than each other; rows without a key come last. Places with
    more than ``hot`` different stretches are compared by all tasks together.
    """
    shared = shared_places(docs, text, key)
    places = shared.where("key is not null").select("key", "doc", "id", "at", "bytes")
    limits = places.stat.approxQuantile("doc", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    position = reduce(lambda a, b: a + b, ((F.col("doc") > x).cast("int") for x in limits), F.lit(0))
    index, found = SuffixIndex(hot), [shared.where("key is null").select("id", "first", "end")]
    for i in range(len(limits) + 1):
        found.append(stored(index.add(places.where(position == i)), "repeats"))
    spans = reduce(DataFrame.union, found).groupBy("id").agg(
        F.collect_set(F.struct("first", "end")).alias("spans"))
    return (
        _with_id(docs, text, key).select("key", "id", _packed("text").alias("text"))
        .join(spans, "id", "left")
        .select("key", _without(F.col("text"), F.col("spans")).alias("found")).select("key", "found.*"))
