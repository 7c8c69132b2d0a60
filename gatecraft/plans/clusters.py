"""Task 2 and its variants: k-means over the three markers of valid readings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatecraft.functions.nearest import FEATURES
from gatecraft.operators import attribution as att
from gatecraft.operators import clustering as km
from gatecraft.operators.grouped_kmeans import grouped_cost, grouped_summary
from gatecraft.plans.common import (
    DEFAULT_ROUNDS,
    DEFAULT_START,
    cached_markers,
    current_labels,
    points,
    start_centres,
)
from gatecraft.session import output_dir
from gatecraft.sources import sinks, tables
from gatecraft.sources.lines import read_text_lines, scan_cluster_table

SUMMARY_COLUMNS = ["cluster_id", "size", *FEATURES]


def write_summary(spark: SparkSession, summary: DataFrame, path: str) -> None:
    """One headerless TSV file ordered by cluster_id."""
    sinks.write_tsv(summary, path, SUMMARY_COLUMNS, [F.col("cluster_id")])


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """A written summary file back as typed rows (without ``set_id``)."""
    return scan_cluster_table(read_text_lines(spark, path)).drop("set_id")


def fit_summary(spark: SparkSession, pts: DataFrame, start: list, rounds: int) -> DataFrame:
    return km.summary_frame(spark, km.summarize(pts, start, rounds))


def cluster_summary(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                    rounds: int = DEFAULT_ROUNDS, output: str | None = None) -> DataFrame:
    """k-means from a saved start set: size and centre per surviving cluster.

    Writes the summary as one TSV file and returns its rows.
    """
    pts = cached_markers(spark, tables_dir)
    summary = fit_summary(spark, pts, start_centres(spark, tables_dir, start), rounds)
    write_summary(spark, summary, output_dir(spark, "cluster_summary", output))
    pts.unpersist()
    return summary


def kmeans_fit(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
               rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Centres left after a fixed number of rounds, by 1-based position."""
    pts = cached_markers(spark, tables_dir)
    fit = km.kmeans(pts, start_centres(spark, tables_dir, start), rounds)
    pts.unpersist()
    rows = [(pos, *c) for pos, c in km.numbered(fit.centres)]
    return spark.createDataFrame(rows, "position int, ly6c double, cd11b double, sca1 double")


def kmeans_until_converged(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                           tolerance: float = 1e-12, max_rounds: int = 100) -> DataFrame:
    """Rounds until the centres stop moving, then the counting pass."""
    pts = cached_markers(spark, tables_dir)
    fit = km.kmeans_until_converged(pts, start_centres(spark, tables_dir, start),
                                    tolerance, max_rounds)
    rows = km.summary_rows(fit.centres, km.final_sizes(pts, fit.centres))
    pts.unpersist()
    return spark.createDataFrame(
        [(*r, fit.rounds) for r in rows],
        "cluster_id int, size bigint, ly6c double, cd11b double, sca1 double, rounds int",
    )


def _labelled(spark: SparkSession, tables_dir: str, centres: str) -> DataFrame:
    table = tables.centroid_set(spark, tables_dir, centres)
    return km.assign(points(spark, tables_dir), km.centres_from_table(table))


def assign_nearest(spark: SparkSession, tables_dir: str, centres: str = DEFAULT_START) -> DataFrame:
    """Every point with the id of its nearest saved centre."""
    return _labelled(spark, tables_dir, centres)


def assign_with_distance(spark: SparkSession, tables_dir: str,
                         centres: str = DEFAULT_START) -> DataFrame:
    """Every point with its nearest saved centre and the Euclidean distance to it."""
    table = tables.centroid_set(spark, tables_dir, centres)
    return km.assign(points(spark, tables_dir), km.centres_from_table(table),
                     distance_col="distance")


def centroid_means(spark: SparkSession, tables_dir: str, centres: str = DEFAULT_START) -> DataFrame:
    table = tables.centroid_set(spark, tables_dir, centres)
    return km.centroid_means(points(spark, tables_dir), km.centres_from_table(table)).select(
        "cluster_id", F.col("n").cast("bigint"), *FEATURES
    )


def cluster_sizes(spark: SparkSession, tables_dir: str, centres: str = DEFAULT_START) -> DataFrame:
    table = tables.centroid_set(spark, tables_dir, centres)
    return km.cluster_sizes(points(spark, tables_dir), km.centres_from_table(table)).select(
        "cluster_id", F.col("size").cast("bigint")
    )


def kmeans_cost(spark: SparkSession, tables_dir: str, centres: str = DEFAULT_START) -> DataFrame:
    table = tables.centroid_set(spark, tables_dir, centres)
    return km.cluster_cost(points(spark, tables_dir), km.centres_from_table(table)).select(
        "cluster_id", F.col("size").cast("bigint"), "sse"
    )


def kmeans_elbow(spark: SparkSession, tables_dir: str, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Fit from every saved start set at once and compare k with the total squared error.

    All fits share one scan of the cached points per round.
    """
    sets = tables.centroid_sets(spark, tables_dir).select("set_id").distinct().collect()
    names = sorted(r["set_id"] for r in sets)
    starts = {name: start_centres(spark, tables_dir, name) for name in names}
    pts = cached_markers(spark, tables_dir)
    fits = km.fit_many(pts, starts, rounds)
    # The final pass of every fit, again over one scan.
    costs = {}
    fitted = [name for name in names if fits[name].centres]
    if fitted:
        nearest = [km.nearest_centre(km.numbered(fits[name].centres)).alias(f"_{i}") for i, name in enumerate(fitted)]
        ids, errors = ([f"{kind}{i}" for i in range(len(fitted))] for kind in ("_id", "_d2"))
        # As in the rounds, a point is aggregated once for all fits.
        alike = pts.select(*nearest).groupBy(
            *[F.col(f"_{i}.id").alias(name) for i, name in enumerate(ids)]).agg(
            *[F.sum(f"_{i}.d2").alias(name) for i, name in enumerate(errors)])
        per_fit = alike.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("_fit"), F.col(own).alias("_id"), F.col(error).alias("_d2"))
            for i, (own, error) in enumerate(zip(ids, errors))])))
        for r in per_fit.groupBy("_fit").agg(
            F.count_distinct("_id").alias("k_final"), F.sum("_d2").alias("sse")
        ).collect():
            costs[fitted[r["_fit"]]] = (int(r["k_final"]), float(r["sse"]))
    pts.unpersist()
    rows = [(name, len(starts[name]), *costs.get(name, (0, 0.0))) for name in names]
    return spark.createDataFrame(rows, "set_id string, k int, k_final int, sse double")


def kmeans_random_start(spark: SparkSession, tables_dir: str, k: int = 4,
                        rounds: int = DEFAULT_ROUNDS, seed: int | None = None) -> DataFrame:
    """k-means from ``k`` centres drawn uniformly from the unit cube.

    Unseeded by default, so results vary between runs; pass ``seed`` to
    repeat one.
    """
    rng = np.random.default_rng(seed)
    start = [tuple(float(v) for v in row) for row in rng.random((k, len(FEATURES)))]
    pts = cached_markers(spark, tables_dir)
    summary = fit_summary(spark, pts, start, rounds)
    pts.unpersist()
    return summary


def kmeans_forgy_start(spark: SparkSession, tables_dir: str, k: int = 4,
                       rounds: int = DEFAULT_ROUNDS, seed: int | None = None) -> DataFrame:
    """k-means started from ``k`` points drawn at random from the data (Forgy).

    The draw orders by a random key and takes ``k``, which Spark plans as a
    per-task top-k: no task sorts more than its own rows and only ``k`` rows
    per task move.
    """
    pts = cached_markers(spark, tables_dir)
    key = F.rand(seed) if seed is not None else F.rand()
    rows = pts.select(*FEATURES).orderBy(key).limit(k).collect()
    start = [tuple(float(r[f]) for f in FEATURES) for r in rows]
    summary = fit_summary(spark, pts, start, rounds)
    pts.unpersist()
    return summary


def cluster_summary_per_experiment(spark: SparkSession, tables_dir: str,
                                   start: str = DEFAULT_START,
                                   rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """A separate k-means summary for each experiment's points.

    All experiments are fitted together: the centre table is a DataFrame
    keyed by experiment, and each round is one join and one aggregation.
    """
    labels = current_labels(spark, tables_dir, "experiment")
    pts = points(spark, tables_dir).join(labels, "sample", "inner")
    return grouped_summary(pts, "experiment", start_centres(spark, tables_dir, start), rounds)


def kmeans_cost_per_experiment(spark: SparkSession, tables_dir: str,
                               start: str = DEFAULT_START,
                               rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Per experiment, each fitted cluster's size and squared error.

    Fits as ``cluster_summary_per_experiment`` does, so experiments can be
    compared by how tightly their points sit around their own centres.
    """
    labels = current_labels(spark, tables_dir, "experiment")
    pts = points(spark, tables_dir).join(labels, "sample", "inner")
    return grouped_cost(pts, "experiment", start_centres(spark, tables_dir, start), rounds)


def _share(df: DataFrame, group: str) -> DataFrame:
    """n_points per (group, cluster_id) and its share of the group's points."""
    counts = df.groupBy(group, "cluster_id").agg(F.count(F.lit(1)).alias("n_points"))
    total = F.sum("n_points").over(Window.partitionBy(group))
    return counts.select(
        group, "cluster_id", F.col("n_points").cast("bigint"),
        (F.col("n_points").cast("double") / total.cast("double")).alias("share"),
    )


def cluster_composition_per_sample(spark: SparkSession, tables_dir: str,
                                   centres: str = DEFAULT_START) -> DataFrame:
    return _share(_labelled(spark, tables_dir, centres), "sample")


def cluster_share_per_kind(spark: SparkSession, tables_dir: str,
                           centres: str = DEFAULT_START) -> DataFrame:
    """Share of each tissue kind's points nearest each saved centre.

    Points are counted per (sample, cluster) before the join to the sheet,
    so only those counts cross the join.
    """
    per_sample = _labelled(spark, tables_dir, centres).groupBy("sample", "cluster_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    kinds = current_labels(spark, tables_dir, "kind")
    joined = per_sample.join(kinds, "sample", "inner")
    counts = joined.groupBy("kind", "cluster_id").agg(F.sum("n").alias("n_points"))
    total = F.sum("n_points").over(Window.partitionBy("kind"))
    return counts.select(
        "kind", "cluster_id", F.col("n_points").cast("bigint"),
        (F.col("n_points").cast("double") / total.cast("double")).alias("share"),
    )


def cluster_composition_per_researcher(spark: SparkSession, tables_dir: str,
                                       centres: str = DEFAULT_START) -> DataFrame:
    """Points per saved cluster credited to each researcher through their listings."""
    per_sample = _labelled(spark, tables_dir, centres).groupBy("sample", "cluster_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    names = att.listings(tables.sample_sheet(spark, tables_dir))
    joined = names.join(per_sample, "sample", "inner")
    out = joined.groupBy("researcher", "cluster_id").agg(
        F.sum(F.col("n") * F.col("n_listings")).cast("bigint").alias("n_points")
    )
    return out.where(F.col("n_points") > 0)


def qc_pool_weekly_profile(spark: SparkSession, tables_dir: str, sample: str = "QC-POOL-0001",
                           centres: str = DEFAULT_START) -> DataFrame:
    """Weekly cluster shares of one control sample, to spot instrument drift.

    Weeks run Monday to Sunday in UTC and are named by their Monday,
    computed from epoch seconds so the session time zone does not matter.
    """
    readings = tables.readings(spark, tables_dir).where(F.col("sample") == sample)
    from gatecraft.operators.gating import select_markers

    pts = select_markers(readings, keep=("sample", "acquired_at"))
    table = tables.centroid_set(spark, tables_dir, centres)
    labelled = km.assign(pts, km.centres_from_table(table))
    day = F.floor(F.unix_seconds("acquired_at") / F.lit(86400)).cast("int")
    # 1970-01-01 was a Thursday: three days after a Monday.
    monday = day - F.pmod(day + F.lit(3), F.lit(7))
    weekly = labelled.withColumn("week_start", F.date_from_unix_date(monday))
    return _share(weekly, "week_start")


def approx_marker_quantiles(spark: SparkSession, tables_dir: str, centres: str = DEFAULT_START,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate 5%, 50% and 95% quantiles of each marker per nearest centre.

    One pass of mergeable quantile sketches per (cluster, marker); no sort.
    """
    labelled = _labelled(spark, tables_dir, centres)
    long = labelled.select(
        "cluster_id",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("marker"), F.col(f).alias("value")) for f in FEATURES
        ])).alias("m"),
    ).select("cluster_id", "m.marker", "m.value")
    q = long.groupBy("cluster_id", "marker").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95)), accuracy).alias("q"),
    )
    return q.select(
        "cluster_id", "marker", F.col("n").cast("bigint"),
        F.col("q")[0].alias("q05"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q95"),
    )
