"""Lloyd's k-means over a persisted point table.

The fit is a short driver loop. Each round labels every point with its
nearest current centre (a projection over literal centres, see
``gatecraft.functions.nearest``) and computes per-cluster counts and means
with one partial-then-final aggregation, so a round shuffles at most
``k`` rows per task and brings ``k`` rows back to the driver. Every round is
planned from the same persisted input with fresh literals, so the plan does
not grow with the number of rounds.

Rules of the fit:

* ties go to the earliest centre in the list;
* a centre that wins no point is dropped for good and the rest keep their
  order, so later positions close up;
* after the last round one more assignment counts points against the final
  centres without moving them; a centre that wins nothing in that pass has
  no row, which can leave a gap in the 1-based positions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatecraft.functions.nearest import FEATURES, nearest_centre

Centre = tuple[float, ...]

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("ly6c", T.DoubleType()),
        T.StructField("cd11b", T.DoubleType()),
        T.StructField("sca1", T.DoubleType()),
    ]
)


def numbered(centres: Sequence[Centre]) -> list[tuple[int, Centre]]:
    """Centres with their 1-based positions as ids."""
    return [(i + 1, tuple(c)) for i, c in enumerate(centres)]


def centres_from_table(table: DataFrame, features: Sequence[str] = FEATURES,
                       id_col: str = "cluster_id") -> list[tuple[int, Centre]]:
    """Read a small cluster table to the driver as ``(id, centre)`` in id order."""
    rows = sorted(table.select(id_col, *features).collect(), key=lambda r: r[0])
    return [(int(r[0]), tuple(float(r[f]) for f in features)) for r in rows]


def assign(points: DataFrame, centres: Sequence[tuple[int, Centre]],
           features: Sequence[str] = FEATURES, id_col: str = "cluster_id",
           distance_col: str | None = None) -> DataFrame:
    """Add the nearest centre's id (and optionally the Euclidean distance).

    Squared distance picks the winner; the square root is taken once, for
    the winner only.
    """
    best = nearest_centre(centres, features)
    out = points.withColumn("_best", best).withColumn(id_col, F.col("_best.id"))
    if distance_col:
        out = out.withColumn(distance_col, F.sqrt(F.col("_best.d2")))
    return out.drop("_best")


def centroid_means(points: DataFrame, centres: Sequence[tuple[int, Centre]],
                   features: Sequence[str] = FEATURES) -> DataFrame:
    """One update step: count and mean of the points nearest each centre."""
    labelled = assign(points, centres, features)
    return labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in features]
    )


def cluster_sizes(points: DataFrame, centres: Sequence[tuple[int, Centre]],
                  features: Sequence[str] = FEATURES) -> DataFrame:
    labelled = assign(points, centres, features)
    return labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))


def cluster_cost(points: DataFrame, centres: Sequence[tuple[int, Centre]],
                 features: Sequence[str] = FEATURES) -> DataFrame:
    """Per cluster: size and the sum of squared distances to its centre."""
    best = nearest_centre(centres, features)
    labelled = points.select(best.alias("_best"))
    return labelled.groupBy(F.col("_best.id").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("size"), F.sum("_best.d2").alias("sse")
    )


@dataclass
class Fit:
    """Result of a fit: the surviving centres, in list order, and rounds run."""

    centres: list[Centre]
    rounds: int


def _means_of_fits(points: DataFrame, fits: Sequence[Sequence[Centre]], features: Sequence[str]) -> DataFrame:
    """Per fit and position: count and mean of the nearest points.

    Points that every fit labels alike are summed first, so each point is
    aggregated once however many fits there are.
    """
    labels = [f"_id{i}" for i in range(len(fits))]
    alike = points.select(
        *[nearest_centre(numbered(centres), features).id.alias(label) for label, centres in zip(labels, fits)],
        *features,
    ).groupBy(*labels).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(f).alias(f) for f in features])
    per_fit = alike.select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("_fit"), F.col(label).alias("_id"))
                           for i, label in enumerate(labels)])), "_n", *features)
    return per_fit.groupBy("_fit", "_id").agg(
        F.sum("_n").alias("_n"), *[(F.sum(f) / F.sum("_n")).alias(f) for f in features])


def _round_many(points: DataFrame, fits: Mapping[str, list[Centre]],
                features: Sequence[str]) -> dict[str, dict[int, tuple[int, Centre]]]:
    """One assignment and mean step for several centre lists over one scan.

    Returns, per fit, ``position -> (count, mean)`` for the positions that
    won at least one point.
    """
    names = [name for name, centres in fits.items() if centres]
    if not names:
        return {name: {} for name in fits}
    if len(names) == 1:
        name = names[0]
        best = nearest_centre(numbered(fits[name]), features)
        stats = points.select(best.id.alias("_id"), *features).groupBy("_id").agg(
            F.count(F.lit(1)).alias("_n"), *[F.avg(f).alias(f) for f in features]
        )
        rows = [(0, r) for r in stats.collect()]
    else:
        stats = _means_of_fits(points, [fits[name] for name in names], features)
        rows = [(r["_fit"], r) for r in stats.collect()]
    out: dict[str, dict[int, tuple[int, Centre]]] = {name: {} for name in fits}
    for fit_index, r in rows:
        out[names[fit_index]][int(r["_id"])] = (
            int(r["_n"]),
            tuple(float(r[f]) for f in features),
        )
    return out


def _step(centres: list[Centre], stats: dict[int, tuple[int, Centre]]) -> list[Centre]:
    """New centre list: means of the winners, in order; losers dropped."""
    return [stats[pos][1] for pos in range(1, len(centres) + 1) if pos in stats]


def fit_many(points: DataFrame, starts: Mapping[str, Sequence[Centre]], rounds: int = 10,
             features: Sequence[str] = FEATURES) -> dict[str, Fit]:
    """Run fixed-round fits from several starting lists, sharing each round's scan."""
    current = {name: [tuple(map(float, c)) for c in start] for name, start in starts.items()}
    for _ in range(rounds):
        stats = _round_many(points, current, features)
        current = {name: _step(current[name], stats[name]) for name in current}
    return {name: Fit(centres, rounds) for name, centres in current.items()}


def kmeans(points: DataFrame, start: Sequence[Centre], rounds: int = 10,
           features: Sequence[str] = FEATURES) -> Fit:
    """Fixed number of rounds, no convergence test; ``rounds=0`` returns the start."""
    return fit_many(points, {"fit": start}, rounds, features)["fit"]


def kmeans_until_converged(points: DataFrame, start: Sequence[Centre], tolerance: float = 1e-12,
                           max_rounds: int = 100, features: Sequence[str] = FEATURES) -> Fit:
    """Rounds until one drops no centre and moves none by more than ``tolerance``."""
    current = [tuple(map(float, c)) for c in start]
    rounds = 0
    while rounds < max_rounds and current:
        stats = _round_many(points, {"fit": current}, features)["fit"]
        new = _step(current, stats)
        rounds += 1
        stable = len(new) == len(current) and all(
            abs(a - b) <= tolerance for old, cur in zip(current, new) for a, b in zip(old, cur)
        )
        current = new
        if stable:
            break
    return Fit(current, rounds)


def final_sizes(points: DataFrame, centres: Sequence[Centre],
                features: Sequence[str] = FEATURES) -> dict[int, int]:
    """Counting pass: points per 1-based position, without moving the centres."""
    if not centres:
        return {}
    best = nearest_centre(numbered(centres), features)
    rows = points.groupBy(best.id.alias("_id")).agg(F.count(F.lit(1)).alias("_n")).collect()
    return {int(r["_id"]): int(r["_n"]) for r in rows}


def summary_rows(centres: Sequence[Centre], sizes: Mapping[int, int]) -> list[tuple]:
    return [
        (pos, sizes[pos], *centre)
        for pos, centre in numbered(centres)
        if sizes.get(pos, 0) > 0
    ]


def summary_frame(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """A cluster summary table from driver-side rows, one per centre."""
    return spark.createDataFrame(list(rows), SUMMARY_SCHEMA)


def summarize(points: DataFrame, start: Sequence[Centre], rounds: int = 10,
              features: Sequence[str] = FEATURES) -> list[tuple]:
    """Fit, then the counting pass: summary rows (cluster_id, size, *centre)."""
    fit = kmeans(points, start, rounds, features)
    return summary_rows(fit.centres, final_sizes(points, fit.centres, features))


def persist_points(points: DataFrame, partitions: int | None = None) -> DataFrame:
    """Keep the clustering input in memory (spilling to disk) for the rounds.

    ``partitions`` spreads a scan that arrives in few splits (one Parquet row
    group, say) across the cluster before it is cached. Lost blocks are
    rebuilt from the short scan-and-filter lineage.
    """
    if partitions:
        points = points.repartition(partitions)
    return points.persist(StorageLevel.MEMORY_AND_DISK)
