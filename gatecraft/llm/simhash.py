"""Near duplicates by SimHash, found through anchor points of a covering code.

Two fingerprints of 64 bits that differ in at most 3 bits differ in at most one
bit of their first or of their last 32 bits. For each half, 31 bits are matched
against a Hamming code. It covers the space with radius 1: every value lies
within one bit of exactly one code word. A value is sent to all code words
within 1 + 1 bits, so two halves that differ in one bit always meet at a code
word, where the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecraft.llm.common import stored, whole_text
from gatecraft.llm.components import components

HASH_SEED = 42
CODE_BITS = 31
# Fingerprints at one anchor that are compared at once; larger sets are dealt out anew.
ANCHOR_LIMIT = 50_000
# Anchors with up to so many fingerprints are compared side by side in one array.
SMALL = 32


def fingerprint(text: str, width: int = 3) -> int:
    """The SimHash of a text's shingles of ``width`` words, as a signed 64-bit number.

    Only A-Z are lower-cased. A text shorter than a shingle is one shingle; one
    without words has fingerprint 0. A bit is set if it is in over half the hashes.
    """
    tokens = text.encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    shingles = [b" ".join(s) for s in zip(*(tokens[i:] for i in range(width)))] or [b" ".join(tokens)]
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(shingles), 1 << 16):
        part = shingles[start:start + (1 << 16)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in part), np.uint64, len(part))
        set_bits += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(shingles)).view(np.int64)[0])


def fingerprint_column(text: str | Column, width: int = 3) -> Column:
    """``fingerprint`` of a text column; null counts as empty."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return of(whole_text(text))


def near_anchors(halves: DataFrame) -> DataFrame:
    """Each row once for every code word (``anchor``) within two bits of its 31-bit ``value``.

    The Hamming code's check value is the exclusive or of the positions (from 1)
    of all set bits; it is 0 for code words. Flipping bits p and p ^ check leads
    to a code word; position 0 stands for no bit.
    """
    masks = [sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> b & 1) for b in range(5)]
    odd = " + ".join(f"{1 << b} * (bit_count(value & {m}L) % 2)" for b, m in enumerate(masks))
    bit = "if({0} = 0, 0L, shiftleft(1L, {0} - 1))"
    return (
        halves.withColumn("check", F.expr(f"cast({odd} as int)"))
        .withColumn("p", F.explode(F.expr(
            f"if(check = 0, array(0), filter(sequence(0, {CODE_BITS}), p -> p < (p ^ check)))")))
        .withColumn("q", F.expr("p ^ check"))
        .withColumn("anchor", F.expr(f"value ^ {bit.format('p')} ^ {bit.format('q')}"))
        .drop("value", "check", "p", "q"))


def _pairs(key: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links that connect all fingerprints of a key that links of ``max_bits`` bits connect."""
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(key)])
    small = np.repeat(sizes <= SMALL, sizes)
    k, p = key[small], prints[small]
    for lag in range(1, min(SMALL, int(sizes.max(initial=0)))):
        at = np.flatnonzero(k[lag:] == k[:-lag])
        at = at[np.bitwise_count(p[at] ^ p[at + lag]) <= max_bits]
        yield np.stack([p[at], p[at + lag]], 1)
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        left = prints[start:start + size]
        while len(left):
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                seed = queue.pop()
                near = np.bitwise_count(left ^ seed) <= max_bits
                found, left = left[near], left[~near]
                queue.extend(found)
                yield np.stack([np.full(len(found), seed), found], 1)


def _compare(dealt: DataFrame, max_bits: int, limit: int | None) -> DataFrame:
    """Compare the fingerprints of each ``key``.

    Returns links (``a``, ``b``). A key with over ``limit`` fingerprints is
    returned instead, as rows with ``key`` set.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, prints, over = np.zeros(0, np.int64), np.zeros(0, np.uint64), None

        def table(links: list[np.ndarray]) -> pd.DataFrame:
            ab = np.concatenate([np.zeros((0, 2), np.uint64), *links]).view(np.int64)
            return pd.DataFrame({"key": pd.array([None] * len(ab), "Int64"), "a": ab[:, 0], "b": ab[:, 1]})

        for batch in batches:
            key = np.r_[key, batch["key"].to_numpy(np.int64)]
            prints = np.r_[prints, batch["fingerprint"].to_numpy(np.int64).view(np.uint64)]
            if not len(key):
                continue
            cut = int(np.searchsorted(key, key[-1])) if over is None else 0
            if over is not None:
                same = int(np.searchsorted(key, over, "right"))
                if same:
                    yield pd.DataFrame({"key": key[:same], "a": prints[:same].view(np.int64), "b": 0})
                    key, prints = key[same:], prints[same:]
                if not len(key):
                    continue
                over, cut = None, int(np.searchsorted(key, key[-1]))
            yield table(list(_pairs(key[:cut], prints[:cut], max_bits)))
            key, prints = key[cut:], prints[cut:]
            if limit and len(key) > limit:
                yield pd.DataFrame({"key": key, "a": prints.view(np.int64), "b": 0})
                over, key, prints = key[0], key[:0], prints[:0]
        yield table(list(_pairs(key, prints, max_bits)))

    parts = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(dealt.repartition(parts, "key").sortWithinPartitions("key").mapInPandas(
        run, "key bigint, a bigint, b bigint"), "compared")


def links(prints: DataFrame, max_bits: int = 3, anchor_limit: int = ANCHOR_LIMIT) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``).

    The links join everything that pairs within ``max_bits`` bits join, without
    listing all pairs of a dense group.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("fingerprints are compared within 0 to 3 bits")
    low = (1 << CODE_BITS) - 1
    halves = (
        prints.select("fingerprint", F.explode(F.array(*(
            F.struct(F.lit(half).alias("half"), F.shiftrightunsigned("fingerprint", 32 * half)
                     .bitwiseAND(F.lit(low)).alias("value")) for half in (0, 1)))).alias("part"))
        .select("fingerprint", "part.*"))
    dealt = near_anchors(halves).select((F.col("anchor") * 2 + F.col("half")).alias("key"), "fingerprint")
    found = _compare(dealt, max_bits, anchor_limit)
    crowded = found.where("key is not null")
    out = found.where("key is null").select("a", "b")
    if not crowded.isEmpty():
        # The other half differs in at most 3 bits, so one of its four bytes is equal.
        again = crowded.select(
            F.col("a").alias("fingerprint"), "key",
            F.posexplode(F.array(*(F.shiftrightunsigned("a", 8 * i).bitwiseAND(F.lit(255)) for i in range(8)))))
        again = again.where("(pos >= 4) = (key % 2 = 0)").select(
            F.xxhash64("key", "pos", "col").alias("key"), "fingerprint")
        out = out.union(_compare(again, max_bits, None).select("a", "b"))
    return out


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Each document's ``fingerprint``, ``text_hash`` and group.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits. ``component_id`` is the smallest key in the document's group; it is
    null only if no document of the group has a key. ``first_hash`` is the text
    hash of the document that stands for the group. Texts without words share
    fingerprint 0. Repeated rows are returned as often as they come.
    """
    prints = stored(docs.select(
        F.col(key).alias("key"), F.xxhash64(whole_text(text)).alias("text_hash"),
        fingerprint_column(text, width).alias("fingerprint")), "fingerprints")
    first = F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "text_hash")).alias("first")
    distinct = stored(prints.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    found = components(links(distinct.select("fingerprint"), max_bits))
    group = F.coalesce("component", "fingerprint").alias("component")
    grouped = stored(distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                     .select("fingerprint", group, "first"), "grouped-fingerprints")
    heads = stored(grouped.groupBy("component").agg(F.min("first").alias("first")), "group-heads")
    labels = stored(grouped.drop("first").join(heads, "component").select("fingerprint", "first"),
                    "fingerprint-groups")
    return prints.join(labels, "fingerprint").select(
        "key", "text_hash", "fingerprint", F.col("first.key").alias("component_id"),
        F.col("first.text_hash").alias("first_hash"))


def one_of_each_group(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 3,
                      max_bits: int = 3) -> DataFrame:
    """The documents that stand for their group, columns unchanged.

    The one with the smallest key stays; of repeated rows, one.
    """
    heads = near_duplicates(docs, text, key, width, max_bits).select(
        F.col("component_id").isNull().alias("no_key"),
        F.coalesce(F.col("component_id").cast("string"), F.lit("")).alias("id"),
        F.col("first_hash").alias("hash")).distinct()
    on = ["no_key", "id", "hash"]
    return (
        docs.select(
            F.struct("*").alias("doc"), F.col(key).isNull().alias("no_key"),
            F.coalesce(F.col(key).cast("string"), F.lit("")).alias("id"),
            F.xxhash64(whole_text(text)).alias("hash"))
        .join(stored(heads, "group-firsts"), on, "left_semi").dropDuplicates(on).select("doc.*"))
