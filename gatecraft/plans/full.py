"""The three tasks as one job, each output replacing the previous run's.

The ranking, the cluster summary and the trimmed refit are written as three
headerless TSV files under one output folder. The trim reads its saved
summary back from the clusters file this run wrote, so the hand-off is the
same as between separately launched jobs. Every write overwrites, so a rerun
after a stop replaces any partial output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecraft.operators import clustering as km
from gatecraft.operators.gating import select_markers
from gatecraft.operators.trimming import DEFAULT_KEEP
from gatecraft.plans.clusters import SUMMARY_COLUMNS, read_summary, write_summary
from gatecraft.plans.common import (
    DEFAULT_ROUNDS,
    DEFAULT_START,
    Saved,
    cached_markers,
    spread,
    start_centres,
)
from gatecraft.plans.ranking import ranking
from gatecraft.plans.trim import kept_points, refit, trim_with
from gatecraft.operators.attribution import ranking_order
from gatecraft.session import output_dir
from gatecraft.sources import lines as ln
from gatecraft.sources import sinks, tables

OUTPUTS = ("ranking", "clusters", "trimmed")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an output folder numbered from 1 across its part files, in name order.

    Each part file is numbered on its own, then shifted by the line counts of
    the files before it; the counts table has one row per part file.
    """
    text = ln.read_text_lines(spark, path, file_col="path")
    counts = sorted((r["path"], r["count"]) for r in text.groupBy("path").count().collect())
    starts, running = [], 0
    for file_path, n in counts:
        starts.append((file_path, running))
        running += int(n)
    offsets = spark.createDataFrame(starts, "path string, _start bigint")
    return text.join(F.broadcast(offsets), "path").select(
        (F.col("_start") + F.col("line_no")).cast("bigint").alias("line_no"), "line"
    )


def _read_outputs(spark: SparkSession, out: str) -> DataFrame:
    parts = []
    for name in OUTPUTS:
        text = numbered_lines(spark, os.path.join(out, name))
        parts.append(text.select(F.lit(name).alias("output"), "line_no", "line"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _clusters_and_trim(spark: SparkSession, pts: DataFrame, start: list, out: str,
                       rounds: int, keep: float) -> None:
    rows = km.summarize(pts, start, rounds)
    clusters_path = os.path.join(out, "clusters")
    write_summary(spark, km.summary_frame(spark, rows), clusters_path)
    saved = Saved.from_table(read_summary(spark, clusters_path))
    trimmed_rows: list[tuple] = []
    if saved.centres:
        with kept_points(spark, trim_with(pts, saved, keep)) as kept:
            trimmed_rows = refit(spark, kept, start, rounds)
    write_summary(spark, km.summary_frame(spark, trimmed_rows), os.path.join(out, "trimmed"))


def full_analysis(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                  rounds: int = DEFAULT_ROUNDS, keep: float = DEFAULT_KEEP,
                  output: str | None = None) -> DataFrame:
    """Ranking, clustering and trim-and-recluster from the typed tables."""
    out = output_dir(spark, "full_analysis", output)
    readings = tables.readings(spark, tables_dir)
    ranked = ranking(tables.sample_sheet(spark, tables_dir), readings)
    sinks.write_tsv(ranked, os.path.join(out, "ranking"), ["researcher", "n_valid"], ranking_order(),
                    single_file=False)
    pts = cached_markers(spark, tables_dir)
    _clusters_and_trim(spark, pts, start_centres(spark, tables_dir, start), out, rounds, keep)
    pts.unpersist()
    return _read_outputs(spark, out)


def full_analysis_from_files(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                             rounds: int = DEFAULT_ROUNDS, keep: float = DEFAULT_KEEP,
                             output: str | None = None) -> DataFrame:
    """All three tasks from raw sheet and measurement lines, quarantining bad lines."""
    out = output_dir(spark, "full_analysis_from_files", output)
    sheet_raw = tables.sheet_lines(spark, tables_dir)
    export = tables.export_lines(spark, tables_dir)
    sinks.write_table(ln.quarantine_sheet_lines(sheet_raw), os.path.join(out, "_quarantine_sheet"))
    sinks.write_table(ln.quarantine_export_lines(export), os.path.join(out, "_quarantine_export"))
    ranked = ranking(ln.scan_experiments(sheet_raw), ln.scan_scatter(export))
    sinks.write_tsv(ranked, os.path.join(out, "ranking"), ["researcher", "n_valid"], ranking_order(),
                    single_file=False)
    readings = ln.scan_measurements(export)
    pts = km.persist_points(spread(select_markers(readings, keep=())))
    _clusters_and_trim(spark, pts, start_centres(spark, tables_dir, start), out, rounds, keep)
    pts.unpersist()
    return _read_outputs(spark, out)


__all__ = ["SUMMARY_COLUMNS", "full_analysis", "full_analysis_from_files"]
