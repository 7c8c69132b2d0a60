"""Task 3 and its variants: trim each saved cluster, then cluster again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecraft.functions.nearest import FEATURES
from gatecraft.operators import clustering as km
from gatecraft.operators import trimming as tr
from gatecraft.operators.plotdata import labelled_points
from gatecraft.plans.clusters import write_summary
from gatecraft.plans.common import (
    DEFAULT_ROUNDS,
    DEFAULT_START,
    Saved,
    cached_markers,
    cached_points,
    saved_table,
    start_centres,
    tie_order,
)
from gatecraft.session import output_dir, scratch_dir, temporary_dir
from gatecraft.sources import sinks

POINT_COLUMNS = ["sample", "export_file", "line_no", "loaded_at", *FEATURES, "cluster_id", "distance"]


@dataclass
class TrimRun:
    """Everything a trim produced, for the jobs built on it."""

    points: DataFrame
    saved: Saved
    trim: tr.Trim


def run_trim(spark: SparkSession, pts: DataFrame, tables_dir: str, saved: str | None = None,
             keep: float = tr.DEFAULT_KEEP, start: str = DEFAULT_START,
             rounds: int = DEFAULT_ROUNDS, exact_rows: int = tr.DEFAULT_EXACT_ROWS) -> TrimRun:
    """Trim against a named saved set, or against a fresh fit's summary.

    For a fresh fit, the summary's counting pass and the trim's scoring are
    the same assignment (a centre that wins no point never wins one), so the
    points are scored once and those counts are the stored sizes.
    """
    if saved:
        table = saved_table(spark, tables_dir, pts, saved, start, rounds)
        return TrimRun(pts, table, trim_with(pts, table, keep, exact_rows))
    fit = km.kmeans(pts, start_centres(spark, tables_dir, start), rounds)
    scored = tr.score(pts, km.numbered(fit.centres)).persist(StorageLevel.MEMORY_AND_DISK)
    counts = tr._counts(scored)
    table = Saved.from_rows(km.summary_rows(fit.centres, counts))
    t = tr.trim_scored(scored, table.sizes, keep, tie_order(pts), exact_rows, counts=counts)
    return TrimRun(pts, table, t)


def trim_with(pts: DataFrame, table: Saved, keep: float = tr.DEFAULT_KEEP,
              exact_rows: int = tr.DEFAULT_EXACT_ROWS) -> tr.Trim:
    return tr.trim(pts, table.centres, table.sizes, keep, order=tie_order(pts),
                   exact_rows=exact_rows)


def store_kept(spark: SparkSession, t: tr.Trim, path: str) -> DataFrame:
    """Write the kept points as a table and return it persisted for the refit.

    The write cuts the lineage of the trim: a lost executor rebuilds the
    refit input from the table, not from the ranking passes.
    """
    sinks.write_table(t.kept, path)
    t.release()
    return km.persist_points(spark.read.parquet(path))


@contextmanager
def kept_points(spark: SparkSession, t: tr.Trim) -> Iterator[DataFrame]:
    """The kept points, stored and persisted until the refit is done."""
    with temporary_dir(spark, "kept") as path:
        kept = store_kept(spark, t, path)
        try:
            yield kept
        finally:
            kept.unpersist()


def refit(spark: SparkSession, kept: DataFrame, start: list, rounds: int) -> list[tuple]:
    return km.summarize(kept, start, rounds)


def trim_and_recluster(spark: SparkSession, tables_dir: str, saved: str | None = None,
                       keep: float = tr.DEFAULT_KEEP, start: str = DEFAULT_START,
                       rounds: int = DEFAULT_ROUNDS, output: str | None = None,
                       saved_path: str | None = None) -> DataFrame:
    """Drop the farthest points of each saved cluster, fit again, summarise.

    The saved table is the summary file at ``saved_path`` (as written by
    ``cluster_summary``), or the saved centroid set named ``saved``; by
    default it is a fresh cluster summary of the same points. Writes one
    TSV file.
    """
    pts = cached_markers(spark, tables_dir)
    if saved_path:
        from gatecraft.plans.clusters import read_summary

        table = Saved.from_table(read_summary(spark, saved_path))
        run = TrimRun(pts, table, trim_with(pts, table, keep))
    else:
        run = run_trim(spark, pts, tables_dir, saved, keep, start, rounds)
    with kept_points(spark, run.trim) as kept:
        rows = refit(spark, kept, start_centres(spark, tables_dir, start), rounds)
    pts.unpersist()
    summary = km.summary_frame(spark, rows)
    write_summary(spark, summary, output_dir(spark, "trim_and_recluster", output))
    return summary


def warm_start_trim_and_recluster(spark: SparkSession, tables_dir: str, saved: str | None = None,
                                  keep: float = tr.DEFAULT_KEEP, rounds: int = DEFAULT_ROUNDS,
                                  start: str = DEFAULT_START) -> DataFrame:
    """As ``trim_and_recluster``, with the refit starting from the saved centres."""
    pts = cached_markers(spark, tables_dir)
    run = run_trim(spark, pts, tables_dir, saved, keep, start, rounds)
    with kept_points(spark, run.trim) as kept:
        rows = refit(spark, kept, [c for _, c in run.saved.centres], rounds)
    pts.unpersist()
    return km.summary_frame(spark, rows)


def trim_outliers(spark: SparkSession, tables_dir: str, saved: str | None = None,
                  keep: float = tr.DEFAULT_KEEP, output: str | None = None) -> DataFrame:
    """The kept points with their saved cluster and distance, written as a table."""
    pts = cached_points(spark, tables_dir)
    run = run_trim(spark, pts, tables_dir, saved, keep)
    path = output_dir(spark, "trim_outliers", output)
    sinks.write_table(run.trim.kept.select(*POINT_COLUMNS), path)
    run.trim.release()
    pts.unpersist()
    return spark.read.parquet(path)


def outlier_points(spark: SparkSession, tables_dir: str, saved: str | None = None,
                   keep: float = tr.DEFAULT_KEEP, output: str | None = None) -> DataFrame:
    """The points the trim drops, written to an outlier table for review."""
    pts = cached_points(spark, tables_dir)
    run = run_trim(spark, pts, tables_dir, saved, keep)
    path = output_dir(spark, "outlier_points", output)
    sinks.write_table(run.trim.dropped.select(*POINT_COLUMNS), path)
    run.trim.release()
    pts.unpersist()
    return spark.read.parquet(path)


def _small_result(df: DataFrame) -> DataFrame:
    """The rows of ``df``, of which there are a few for each cluster, apart from their input."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def cluster_radius(spark: SparkSession, tables_dir: str, saved: str | None = None,
                   keep: float = tr.DEFAULT_KEEP) -> DataFrame:
    """Per saved cluster: the farthest kept and the nearest dropped distance."""
    pts = cached_markers(spark, tables_dir)
    run = run_trim(spark, pts, tables_dir, saved, keep)
    radius = _small_result(tr.radius(run.trim.flagged))
    run.trim.release()
    pts.unpersist()
    return radius


def trim_quota_report(spark: SparkSession, tables_dir: str, saved: str | None = None,
                      keep: float = tr.DEFAULT_KEEP) -> DataFrame:
    """Per saved cluster: stored size, quota, assigned and kept counts.

    Needs only the per-cluster counts, so no point is ranked.
    """
    pts = cached_markers(spark, tables_dir)
    table = saved_table(spark, tables_dir, pts, saved)
    scored = tr.score(pts, table.centres)
    counts = tr._counts(scored)
    plan = tr.TrimPlan(quotas={c: tr.quota(s, keep) for c, s in table.sizes.items()}, counts=counts)
    pts.unpersist()
    return spark.createDataFrame(
        tr.quota_report_rows(plan, table.sizes),
        "cluster_id int, stored_size bigint, quota bigint, n_assigned bigint, n_kept bigint",
    )


def _refit_labels(spark: SparkSession, kept: DataFrame, start: list, rounds: int) -> DataFrame:
    """The kept points with their saved and their refit cluster."""
    fit = km.kmeans(kept, start, rounds)
    return km.assign(kept.withColumnRenamed("cluster_id", "saved_cluster_id"),
                     km.numbered(fit.centres), id_col="refit_cluster_id")


def trim_vs_refit_crosstab(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                           rounds: int = DEFAULT_ROUNDS, keep: float = tr.DEFAULT_KEEP) -> DataFrame:
    """Kept points counted by saved cluster and by the refit's final cluster."""
    pts = cached_markers(spark, tables_dir)
    run = run_trim(spark, pts, tables_dir, None, keep, start, rounds)
    with kept_points(spark, run.trim) as kept:
        labelled = _refit_labels(spark, kept, start_centres(spark, tables_dir, start), rounds)
        counts = _small_result(labelled.groupBy("saved_cluster_id", "refit_cluster_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("n_points")))
    pts.unpersist()
    return counts


def trimmed_points_plot_file(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                             rounds: int = DEFAULT_ROUNDS, keep: float = tr.DEFAULT_KEEP,
                             output: str | None = None) -> DataFrame:
    """The kept points labelled by the refit's clusters, in the plot-file layout.

    Written as ordered, headerless TSV part files: a single file would make
    one task write every kept point. The returned rows come from the stored
    table of kept points.
    """
    pts = cached_markers(spark, tables_dir)
    run = run_trim(spark, pts, tables_dir, None, keep, start, rounds)
    kept = store_kept(spark, run.trim, scratch_dir(spark, "kept"))
    pts.unpersist()
    labelled = _refit_labels(spark, kept, start_centres(spark, tables_dir, start), rounds)
    plot = labelled_points(labelled.withColumnRenamed("refit_cluster_id", "cluster_id"))
    path = output_dir(spark, "trimmed_points_plot_file", output)
    sinks.write_tsv(plot, path, ["cluster_id", "size", *FEATURES],
                    ["cluster_id", *FEATURES], single_file=False)
    kept.unpersist()
    return plot


def iterated_trim(spark: SparkSession, tables_dir: str, passes: int = 3,
                  start: str = DEFAULT_START, keep: float = tr.DEFAULT_KEEP,
                  rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Repeat trim-and-recluster, each pass trimming the previous pass's kept points."""
    pts = cached_markers(spark, tables_dir)
    first = start_centres(spark, tables_dir, start)
    table = saved_table(spark, tables_dir, pts, None, start, rounds)
    current, cached, out = pts, pts, []
    with temporary_dir(spark, "passes") as folder:
        for p in range(1, passes + 1):
            if not table.centres:
                break
            kept = store_kept(spark, trim_with(current, table, keep), f"{folder}/{p}")
            cached.unpersist()
            rows = refit(spark, kept, first, rounds)
            out.extend((p, *r) for r in rows)
            current, cached = kept.drop("cluster_id", "distance"), kept
            table = Saved.from_rows(rows)
        cached.unpersist()
    return spark.createDataFrame(
        out, "pass int, cluster_id int, size bigint, ly6c double, cd11b double, sca1 double"
    )


def approx_trim_outliers(spark: SparkSession, tables_dir: str, saved: str | None = None,
                         keep: float = tr.DEFAULT_KEEP, output: str | None = None) -> DataFrame:
    """Trim by an approximate per-cluster distance cut: one sketch pass, no rank. Written as a table."""
    pts = cached_points(spark, tables_dir)
    table = saved_table(spark, tables_dir, pts, saved)
    scored = tr.score(pts, table.centres)
    path = output_dir(spark, "approx_trim_outliers", output)
    sinks.write_table(tr.approx_trim(scored, table.sizes, keep).select(*POINT_COLUMNS), path)
    pts.unpersist()
    return spark.read.parquet(path)


def approx_trim_thresholds(spark: SparkSession, tables_dir: str, saved: str | None = None,
                           keep: float = tr.DEFAULT_KEEP) -> DataFrame:
    """Each saved cluster's approximate trim cut-off distance, without sorting."""
    pts = cached_markers(spark, tables_dir)
    table = saved_table(spark, tables_dir, pts, saved)
    scored = tr.score(pts, table.centres)
    counts = tr._counts(scored)
    kept = {c: min(tr.quota(table.sizes.get(c, 0), keep), n) for c, n in counts.items()}
    cutoffs = tr.approx_cutoffs(scored, counts, kept)
    pts.unpersist()
    rows = [(c, counts[c], kept[c], cutoffs.get(c)) for c in sorted(counts)]
    return spark.createDataFrame(rows, "cluster_id int, n bigint, m bigint, cutoff double")
