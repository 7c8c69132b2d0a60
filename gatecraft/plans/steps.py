"""The building blocks of the three tasks, each runnable on its own.

These expose one step of a pipeline over the tables, to inspect an
intermediate result or to reuse it in another job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatecraft.functions.nearest import FEATURES
from gatecraft.operators import attribution as att
from gatecraft.operators import clustering as km
from gatecraft.operators import gating
from gatecraft.operators import trimming as tr
from gatecraft.plans.clusters import SUMMARY_COLUMNS, fit_summary
from gatecraft.plans.common import (
    DEFAULT_ROUNDS,
    DEFAULT_START,
    cached_markers,
    points,
    start_centres,
)
from gatecraft.plans.full import numbered_lines
from gatecraft.session import output_dir
from gatecraft.sources import lines as ln
from gatecraft.sources import sinks, tables


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement lines with blank lines and headers (anywhere in a file) removed."""
    c = ln.classify_export_lines(tables.export_lines(spark, tables_dir))
    return c.where(F.col("kind").isin("accepted", "rejected")).select(
        "export_file", "line_no", F.col("text").alias("line")
    )


def join_sample_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (sheet row, name) listing of a measured sample with the sample's valid count."""
    sheet = tables.sample_sheet(spark, tables_dir)
    names = att.explode_names(sheet, with_position=False)
    counts = gating.count_valid(tables.readings(spark, tables_dir))
    return names.join(counts, "sample", "inner").select("researcher", "sample", "n_valid")


def total_per_researcher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each researcher's total credit, unordered."""
    from gatecraft.plans.ranking import ranking

    return ranking(tables.sample_sheet(spark, tables_dir), tables.readings(spark, tables_dir))


def rank_researchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals in ranking order, with each row's 1-based position.

    Positions come from a range-partitioned sort plus per-partition offsets,
    so no single task has to hold the whole ranking.
    """
    from gatecraft.operators.plotdata import with_position

    ranked = with_position(total_per_researcher(spark, tables_dir), att.ranking_order())
    return ranked.select("position", "researcher", "n_valid")


def order_clusters(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                   rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """The cluster summary with each row's position in cluster_id order."""
    pts = cached_markers(spark, tables_dir)
    summary = fit_summary(spark, pts, start_centres(spark, tables_dir, start), rounds)
    pts.unpersist()
    # At most one row per starting centre, so one window task is enough.
    order = Window.orderBy("cluster_id")
    return summary.select(F.row_number().over(order).cast("bigint").alias("position"), *SUMMARY_COLUMNS)


def attach_centroids(spark: SparkSession, tables_dir: str, centres: str = DEFAULT_START) -> DataFrame:
    """Point counts per nearest saved centre joined to that centre's coordinates."""
    table = tables.centroid_set(spark, tables_dir, centres)
    sizes = km.cluster_sizes(points(spark, tables_dir), km.centres_from_table(table))
    return sizes.join(F.broadcast(table.select("cluster_id", *FEATURES)), "cluster_id").select(
        "cluster_id", F.col("size").cast("bigint"), *FEATURES
    )


def attach_trim_quota(spark: SparkSession, tables_dir: str, saved: str = DEFAULT_START,
                      keep: float = tr.DEFAULT_KEEP) -> DataFrame:
    """Scored points with their saved cluster's quota, floor(stored size × keep) in doubles."""
    table = tables.centroid_set(spark, tables_dir, saved)
    scored = tr.score(points(spark, tables_dir), km.centres_from_table(table))
    quotas = table.select(
        "cluster_id", F.floor(F.col("size").cast("double") * F.lit(float(keep))).cast("bigint").alias("quota")
    )
    return scored.join(F.broadcast(quotas), "cluster_id")


def sink_ranking(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the ranking as ordered, headerless TSV part files; return its numbered lines."""
    path = output_dir(spark, "sink_ranking", output)
    sinks.write_tsv(total_per_researcher(spark, tables_dir), path, ["researcher", "n_valid"],
                    att.ranking_order(), single_file=False)
    return numbered_lines(spark, path)


def sink_cluster_table(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                       rounds: int = DEFAULT_ROUNDS, output: str | None = None) -> DataFrame:
    """Write the cluster summary as one headerless TSV file; return its numbered lines."""
    path = output_dir(spark, "sink_cluster_table", output)
    pts = cached_markers(spark, tables_dir)
    summary = fit_summary(spark, pts, start_centres(spark, tables_dir, start), rounds)
    pts.unpersist()
    sinks.write_tsv(summary, path, SUMMARY_COLUMNS, [F.col("cluster_id")])
    return numbered_lines(spark, path)
