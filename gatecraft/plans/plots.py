"""Plot-ready tables: labelled points, thinned samples, extents and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecraft.functions.nearest import FEATURES
from gatecraft.operators import clustering as km
from gatecraft.operators import plotdata as pd_
from gatecraft.operators.gating import READING_KEY
from gatecraft.plans.clusters import fit_summary
from gatecraft.plans.common import DEFAULT_ROUNDS, DEFAULT_START, cached_markers, points, start_centres
from gatecraft.session import output_dir
from gatecraft.sources import sinks, tables

# Order in which labelled points are numbered for thinning.
POINT_ORDER = ("export_file", "line_no", "loaded_at")


def _labelled(spark: SparkSession, tables_dir: str, centres: str) -> DataFrame:
    table = tables.centroid_set(spark, tables_dir, centres)
    return km.assign(points(spark, tables_dir), km.centres_from_table(table))


def labelled_points(spark: SparkSession, tables_dir: str, centres: str = DEFAULT_START,
                    output: str | None = None) -> DataFrame:
    """Every point with its nearest saved centre, written in the plot-file layout.

    The file is written as ordered, headerless TSV part files, so no single
    task writes every point; read one after another they form the plot file.
    """
    labelled = _labelled(spark, tables_dir, centres)
    path = output_dir(spark, "labelled_points", output)
    sinks.write_tsv(
        labelled.select("cluster_id", F.lit(1).cast("bigint").alias("size"), *FEATURES, *POINT_ORDER),
        path, ["cluster_id", "size", *FEATURES], list(POINT_ORDER), single_file=False,
    )
    return pd_.labelled_points(labelled)


def _positioned(spark: SparkSession, tables_dir: str, centres: str) -> DataFrame:
    labelled = _labelled(spark, tables_dir, centres)
    return pd_.number_by_file(labelled.select("cluster_id", *FEATURES, *POINT_ORDER), POINT_ORDER[0], POINT_ORDER[1:])


def systematic_sample(spark: SparkSession, tables_dir: str, step: int = pd_.DEFAULT_SCALE,
                      centres: str = DEFAULT_START) -> DataFrame:
    """Points numbered step, 2·step, … in file order, for the 2-D plot."""
    sampled = pd_.systematic_sample(_positioned(spark, tables_dir, centres), step)
    return sampled.select("position", "cluster_id", "ly6c", "cd11b")


def systematic_sample_3d(spark: SparkSession, tables_dir: str, step: int = pd_.DEFAULT_SCALE,
                         centres: str = DEFAULT_START) -> DataFrame:
    """Points numbered 1, step + 1, … in file order, for the 3-D plot."""
    sampled = pd_.systematic_sample(_positioned(spark, tables_dir, centres), step, first=True)
    return sampled.select("position", "cluster_id", *FEATURES)


def bernoulli_sample_points(spark: SparkSession, tables_dir: str,
                            fraction: float = 1.0 / pd_.DEFAULT_SCALE, seed: int = 25,
                            centres: str = DEFAULT_START) -> DataFrame:
    """About one labelled point in ``1/fraction``, drawn independently and repeatably."""
    drawn = pd_.bernoulli_sample(_labelled(spark, tables_dir, centres), READING_KEY, fraction, seed)
    return pd_.labelled_points(drawn)


def feature_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pd_.feature_extents(points(spark, tables_dir))


def centroid_weights(spark: SparkSession, tables_dir: str, centres: str = DEFAULT_START,
                     scale: int = pd_.DEFAULT_SCALE) -> DataFrame:
    """Marker weights of a saved set's centres for the centroid plot."""
    return pd_.centroid_weights(tables.centroid_set(spark, tables_dir, centres), scale)


def centroid_plot_data(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                       rounds: int = DEFAULT_ROUNDS, scale: int = pd_.DEFAULT_SCALE) -> DataFrame:
    """Fit the cluster summary and reduce it to weighted centres."""
    pts = cached_markers(spark, tables_dir)
    summary = fit_summary(spark, pts, start_centres(spark, tables_dir, start), rounds)
    pts.unpersist()
    return pd_.centroid_weights(summary, scale, keep_size=True)
