"""The streaming jobs over a stored table, which is delivered load by load.

Each job runs until every load has been processed and returns the final
result. Loads, checkpoints and results lie in the shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatecraft.operators import clustering as km
from gatecraft.session import scratch_dir
from gatecraft.sources import tables
from gatecraft.streaming import jobs, tracking
from gatecraft.streaming.loads import deliver, read_loads


def _readings(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    readings = tables.readings(spark, tables_dir)
    folder = os.path.join(run, "loads")
    deliver(readings, F.unix_micros("loaded_at"), folder)
    return read_loads(spark, folder, readings.schema)


def _places(spark: SparkSession, name: str) -> tuple[str, str, str]:
    """A new folder for the run, with the places of its result and its checkpoint."""
    run = scratch_dir(spark, name)
    return run, os.path.join(run, "result"), os.path.join(run, "checkpoint")


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()


def _saved_centres(spark: SparkSession, tables_dir: str, set_id: str) -> list[tuple[int, km.Centre]]:
    return km.centres_from_table(tables.centroid_set(spark, tables_dir, set_id))


def stream_valid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of all and valid readings per sample."""
    run, out, progress = _places(spark, "stream-valid-counts")
    _finish(jobs.stream_valid_counts(_readings(spark, tables_dir, run), out, progress))
    return jobs.valid_counts(spark, out)


def stream_researcher_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The researcher ranking by streamed counts and the stored sample sheet."""
    run, out, progress = _places(spark, "stream-ranking")
    _finish(jobs.stream_valid_counts(_readings(spark, tables_dir, run), out, progress))
    return jobs.researcher_ranking(spark, out, tables.sample_sheet(spark, tables_dir))


def stream_label_points(spark: SparkSession, tables_dir: str, set_id: str = "unit4") -> DataFrame:
    """Every point with its nearest centre of a saved set."""
    run, out, progress = _places(spark, "stream-labels")
    centres = _saved_centres(spark, tables_dir, set_id)
    _finish(jobs.stream_label_points(_readings(spark, tables_dir, run), centres, out, progress))
    return spark.read.parquet(out)


def stream_cluster_sizes(spark: SparkSession, tables_dir: str, set_id: str = "unit4") -> DataFrame:
    """Points per nearest centre of a saved set."""
    run, out, progress = _places(spark, "stream-sizes")
    centres = _saved_centres(spark, tables_dir, set_id)
    _finish(jobs.stream_cluster_sizes(_readings(spark, tables_dir, run), centres, out, progress))
    return jobs.cluster_sizes(spark, out)


def stream_track_centres(spark: SparkSession, tables_dir: str, set_id: str = "unit4") -> DataFrame:
    """The centres of a saved set after each day, as they follow the arriving points."""
    run, out, progress = _places(spark, "stream-centres")
    centres = _saved_centres(spark, tables_dir, set_id)
    _finish(tracking.stream_track_centres(_readings(spark, tables_dir, run), centres, out, progress))
    return tracking.tracked_centres(spark, out)


def _stream_hours(spark: SparkSession, tables_dir: str) -> str:
    run, out, progress = _places(spark, "stream-hours")
    _finish(jobs.stream_hourly_valid_counts(_readings(spark, tables_dir, run), out, progress))
    return out


def stream_hourly_valid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts of all and valid readings per sample, without late rows."""
    return jobs.hourly_counts(spark, _stream_hours(spark, tables_dir))


def stream_late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every load's rows, how many came too late, and the lateness that would have kept them all."""
    run, out, progress = _places(spark, "stream-late-rows")
    _finish(jobs.stream_late_row_report(_readings(spark, tables_dir, run), out, progress))
    return jobs.late_row_report(spark, out)


def stream_dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first delivery of each export file line."""
    run, out, progress = _places(spark, "stream-dedupe")
    _finish(jobs.stream_dedupe_readings(_readings(spark, tables_dir, run), out, progress))
    return spark.read.parquet(out)


def stream_parse_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings of all raw measurement lines."""
    run, out, progress = _places(spark, "stream-parse")
    lines = tables.export_lines(spark, tables_dir)
    folder = os.path.join(run, "loads")
    deliver(lines, F.col("export_file"), folder)
    _finish(jobs.stream_parse_exports(read_loads(spark, folder, lines.schema), out, progress))
    return spark.read.parquet(os.path.join(out, "readings")).drop("batch")
