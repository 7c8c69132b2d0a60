"""Mix sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / source size``
times. These expected copies are summed along the source's documents, one
random offset is added, and a document is emitted once for each whole number
that the sum crosses on it. Documents are ordered by size, so that short and
long ones are taken in equal measure and the words taken stay near the target.
In a small source one long document can still tip the scale. So a few random
offsets are tried at once, and the source keeps the one that comes nearest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecraft.llm.common import stored, words

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
OFFSETS = 32


def targets(sizes: Sequence[int], weights: Sequence[float], total: float,
            max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share ``total`` by weight, but give no source over ``max_repeats`` times its size.

    What a full source cannot take is shared again among the others.
    """
    out = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(total)
    while open_:
        weight = math.fsum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight >= max_repeats * sizes[i]}
        if not full:
            for i in open_:
                out[i] = left * weights[i] / weight
            break
        for i in full:
            out[i] = max_repeats * sizes[i]
        left -= math.fsum(out[i] for i in full)
        open_ -= full
    return out


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
        weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS,
        seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc`` (the row as it came), ``size`` (words), ``source_size``,
    ``target`` and ``copies``. ``weights`` are dealt to the sources in code
    point order, over and over; rows without a source form the last one. A
    null or empty text has size 0. The same rows and seed give the same mix.

    One row per source and range partition reaches the driver, so its size
    follows the number of sources, not of documents.
    """
    spark = docs.sparkSession
    order = ["no_source", "source", "size", "key"]
    sized = docs.select(
        F.struct("*").alias("doc"), F.size(words(F.col(text))).cast("bigint").alias("size"),
        F.col(source).isNull().alias("no_source"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        F.col(key).alias("key"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(
        sized.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id()).drop("key"), "mix-order")
    runs = ordered.groupBy("no_source", "source", "part").agg(
        F.min("place").alias("first"), F.count("*").alias("n"), F.sum("size").alias("size")).collect()
    runs.sort(key=lambda r: (r["no_source"], r["source"], r["part"]))
    names = list(dict.fromkeys((r["no_source"], r["source"]) for r in runs))
    sizes = dict.fromkeys(names, 0)
    for r in runs:
        sizes[r["no_source"], r["source"]] += r["size"]
    shares = [w for w, _ in zip(cycle(weights), names)]
    wanted = dict(zip(names, targets(list(sizes.values()), shares, sum(sizes.values()), max_repeats)))
    table, before = [], dict.fromkeys(names, 0)
    for r in runs:
        name = r["no_source"], r["source"]
        rate = wanted[name] / sizes[name] if sizes[name] else 0.0
        table.append((*name, r["part"], before[name] - r["first"], sizes[name], wanted[name], rate))
        before[name] += r["n"]
    on = ["no_source", "source", "part"]
    placed = ordered.join(spark.createDataFrame(
        table, "no_source boolean, source string, part int, shift bigint, source_size bigint,"
               " target double, rate double"), on)

    def copies(offset: Column) -> Column:
        rank, rate = F.col("place") + F.col("shift"), F.col("rate")
        crossed = F.floor((rank + 1) * rate + offset) - F.floor(rank * rate + offset)
        return F.least(crossed, F.ceil(rate)).cast("bigint")

    # Multiples of 2^-20, so that adding one to a whole number is exact.
    start = F.pmod(F.xxhash64("no_source", "source", F.lit(seed)), F.lit((1 << 20) // OFFSETS))
    offsets = [(start + i * ((1 << 20) // OFFSETS)) / F.lit(1 << 20) for i in range(OFFSETS)]
    tried = placed.groupBy("no_source", "source").agg(
        F.first("target").alias("target"), F.first(start).alias("start"),
        *(F.sum(copies(x) * F.col("size")).alias(f"taken{i}") for i, x in enumerate(offsets))).collect()
    best = [(r["no_source"], r["source"], (r["start"] + ((1 << 20) // OFFSETS) * min(
        range(OFFSETS), key=lambda i: abs(r[f"taken{i}"] - r["target"]))) / (1 << 20)) for r in tried]
    return placed.join(
        spark.createDataFrame(best, "no_source boolean, source string, offset double"), on[:2]
    ).select("doc", "size", "source_size", "target", copies(F.col("offset")).alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, columns unchanged."""
    return (mix(docs, **options).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*"))
