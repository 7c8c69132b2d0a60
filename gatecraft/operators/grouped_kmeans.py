"""k-means fitted separately within every group, all groups in the same rounds.

The centre lists live in a DataFrame keyed by ``(group, position)`` instead
of on the driver, so the number of groups can grow with the data. A round
joins the points to their group's centre list (Spark broadcasts it when the
runtime size check allows, and shuffles otherwise), labels each point with
``array_min`` over the list, and aggregates partial sums per
``(group, position)``. Positions are then renumbered densely per group, which
drops the centres that won nothing. Every round's centres are written and read
back, so lineage does not grow, and Spark plans the next join from their real size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatecraft.functions.nearest import FEATURES
from gatecraft.session import scratch_dir


def _d2(c: Column, features: Sequence[str]) -> Column:
    total = None
    for f in features:
        diff = F.col(f) - c[f]
        term = diff * diff
        total = term if total is None else total + term
    return total


def _stored(centres: DataFrame) -> DataFrame:
    path = scratch_dir(centres.sparkSession, "group-centres")
    centres.write.parquet(path)
    return centres.sparkSession.read.schema(centres.schema).parquet(path)


def _nearest(points: DataFrame, centres: DataFrame, group: str,
             features: Sequence[str]) -> DataFrame:
    lists = centres.groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct("position", *features))).alias("_cs")
    ).withColumnRenamed(group, "_g")
    joined = points.join(lists, points[group].eqNullSafe(lists["_g"]), "inner").drop("_g")
    best = F.array_min(
        F.transform("_cs", lambda c: F.struct(_d2(c, features).alias("d2"), c["position"].alias("p")))
    )
    return joined.withColumn("_best", best).drop("_cs")


def grouped_kmeans(points: DataFrame, group: str, start: Sequence[Sequence[float]],
                   rounds: int = 10, features: Sequence[str] = FEATURES) -> DataFrame:
    """Centre table ``(group, position, *features)`` after ``rounds`` rounds."""
    start_rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), *[F.lit(float(v)).alias(f) for f, v in zip(features, c)])
        for i, c in enumerate(start)
    ])
    centres = _stored(points.select(group).distinct().select(group, F.inline(start_rows)))
    for _ in range(rounds):
        labelled = _nearest(points, centres, group, features)
        stats = labelled.groupBy(group, F.col("_best.p").alias("_p")).agg(
            *[F.avg(f).alias(f) for f in features]
        )
        order = Window.partitionBy(group).orderBy("_p")
        centres = _stored(stats.select(
            group, F.row_number().over(order).cast("int").alias("position"), *features))
    return centres


def _final_pass(points: DataFrame, centres: DataFrame, group: str,
                features: Sequence[str]) -> DataFrame:
    """Centres joined with their point count and summed squared distance."""
    labelled = _nearest(points, centres, group, features)
    stats = labelled.groupBy(group, F.col("_best.p").alias("position")).agg(
        F.count(F.lit(1)).alias("size"), F.sum("_best.d2").alias("sse")
    ).withColumnRenamed(group, "_g")
    return centres.join(
        stats,
        centres[group].eqNullSafe(stats["_g"]) & (centres["position"] == stats["position"]),
        "inner",
    )


def grouped_summary(points: DataFrame, group: str, start: Sequence[Sequence[float]],
                    rounds: int = 10, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per group: cluster_id (1-based position), size from a counting pass, centre."""
    pts = points.select(group, *features).persist(StorageLevel.MEMORY_AND_DISK)
    centres = grouped_kmeans(pts, group, start, rounds, features)
    out = _final_pass(pts, centres, group, features)
    summary = _stored(out.select(
        centres[group],
        centres["position"].cast("int").alias("cluster_id"),
        F.col("size").cast("bigint"),
        *[centres[f] for f in features],
    ))
    pts.unpersist()
    return summary


def grouped_cost(points: DataFrame, group: str, start: Sequence[Sequence[float]],
                 rounds: int = 10, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per group and fitted cluster: size and sum of squared distances to the centre.

    The same fit as ``grouped_summary``; its counting pass also sums each
    point's squared distance to the centre it is nearest, so the cost needs
    no extra scan.
    """
    pts = points.select(group, *features).persist(StorageLevel.MEMORY_AND_DISK)
    centres = grouped_kmeans(pts, group, start, rounds, features)
    out = _final_pass(pts, centres, group, features)
    cost = _stored(out.select(
        centres[group],
        centres["position"].cast("int").alias("cluster_id"),
        F.col("size").cast("bigint"),
        F.col("sse").cast("double"),
    ))
    pts.unpersist()
    return cost
