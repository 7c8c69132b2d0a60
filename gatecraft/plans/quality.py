"""Data-quality jobs over the readings and the sample sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecraft.functions.gate import valid_reading
from gatecraft.functions.nearest import FEATURES
from gatecraft.operators import quality as q
from gatecraft.operators.attribution import current_rows
from gatecraft.operators.gating import select_markers
from gatecraft.session import output_dir
from gatecraft.sources import sinks, tables


def dedupe_readings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One reading per export file line, the earliest loaded, written as a table."""
    path = output_dir(spark, "dedupe_readings", output)
    sinks.write_table(q.dedupe_readings(tables.readings(spark, tables_dir)), path)
    return spark.read.parquet(path)


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.duplicate_deliveries(tables.readings(spark, tables_dir))


def late_files(spark: SparkSession, tables_dir: str, max_lag_hours: float = 24.0) -> DataFrame:
    return q.late_files(tables.readings(spark, tables_dir), max_lag_hours)


def unmatched_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.unmatched_samples(tables.readings(spark, tables_dir), tables.sample_sheet(spark, tables_dir))


def sample_marker_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: point count and each marker's mean and sample standard deviation.

    A failed stain shows as a marker whose spread collapses or whose mean
    drifts; one partial-then-final aggregation per sample.
    """
    pts = select_markers(tables.readings(spark, tables_dir))
    stats = [F.count(F.lit(1)).cast("bigint").alias("n_points")]
    for f in FEATURES:
        stats += [F.avg(f).alias(f"mean_{f}"), F.stddev_samp(f).alias(f"sd_{f}")]
    return pts.groupBy("sample").agg(*stats)


def weekly_valid_rate_per_instrument(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of readings passing the scatter gate per instrument and UTC week.

    Readings are counted per (sample, week) first, so the join to the
    current sheet rows moves one row per sample and week.
    """
    day = F.floor(F.unix_seconds("acquired_at") / F.lit(86400)).cast("int")
    # 1970-01-01 was a Thursday: three days after a Monday.
    week = F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))
    per_sample = tables.readings(spark, tables_dir).groupBy("sample", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(valid_reading()).alias("n_valid")
    )
    instruments = current_rows(tables.sample_sheet(spark, tables_dir)).select("sample", "instrument")
    joined = per_sample.join(instruments, "sample", "inner")
    return joined.groupBy("instrument", "week_start").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("n_valid").cast("bigint").alias("n_valid")
    ).select("instrument", "week_start", "n_rows", "n_valid",
             (F.col("n_valid").cast("double") / F.col("n_rows").cast("double")).alias("valid_rate"))
