"""Data-quality operators: repeated deliveries, late files and unmatched samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatecraft.functions.gate import DEFAULT_HIGH, DEFAULT_LOW, valid_reading

# One delivered file line: a reading's identity across repeated deliveries.
LINE_KEY = ("export_file", "line_no")


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per (export_file, line_no): the copy with the smallest loaded_at.

    Copies equal in file, line and load time are identical, so the choice is
    unique. ``row_number() = 1`` is planned with a group limit, so each task
    drops its own repeats before the shuffle.
    """
    w = Window.partitionBy(*LINE_KEY).orderBy(F.col("loaded_at").asc())
    return (
        readings.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def duplicate_deliveries(readings: DataFrame) -> DataFrame:
    """Files with more rows than distinct lines, and how their loads differ."""
    per_file = readings.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("line_no").alias("n_lines"),
        F.count_distinct("loaded_at").alias("n_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_file.where(F.col("n_rows") > F.col("n_lines")).select(
        "export_file",
        F.col("n_rows").cast("bigint"),
        F.col("n_lines").cast("bigint"),
        F.col("n_loads").cast("bigint"),
        "first_loaded_at",
        "last_loaded_at",
    )


def late_files(readings: DataFrame, max_lag_hours: float = 24.0) -> DataFrame:
    """Files first loaded more than ``max_lag_hours`` after their last acquisition."""
    per_file = readings.groupBy("export_file").agg(
        F.max("acquired_at").alias("last_acquired_at"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    lag_us = F.unix_micros("first_loaded_at") - F.unix_micros("last_acquired_at")
    lag_hours = (lag_us.cast("double") / F.lit(3_600_000_000.0)).alias("lag_hours")
    return per_file.select("export_file", "last_acquired_at", "first_loaded_at", lag_hours).where(
        F.col("lag_hours") > F.lit(max_lag_hours)
    )


def unmatched_samples(readings: DataFrame, sheet: DataFrame) -> DataFrame:
    """Samples on one side only: measured but unlisted, or listed but unmeasured.

    Both sides are reduced to one row per sample before a full outer join.
    """
    measured = readings.groupBy("sample").agg(F.count(F.lit(1)).alias("n_readings"))
    listed = sheet.select("sample").distinct().withColumn("_listed", F.lit(True))
    both = measured.join(listed, "sample", "full_outer")
    return both.where(F.col("_listed").isNull() | F.col("n_readings").isNull()).select(
        "sample",
        F.when(F.col("_listed").isNull(), "unlisted").otherwise("unmeasured").alias("side"),
        F.coalesce(F.col("n_readings"), F.lit(0)).cast("bigint").alias("n_readings"),
    )


def valid_rate_by(readings: DataFrame, labels: DataFrame, label: str,
                  low: int = DEFAULT_LOW, high: int = DEFAULT_HIGH) -> DataFrame:
    """Share of valid readings per label of the sample (e.g. its instrument).

    Readings are counted per sample first, so the join to the labels moves
    one row per sample; samples without a label are left out.
    """
    per_sample = readings.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(valid_reading("fsc_a", "ssc_a", low, high)).alias("n_valid"),
    )
    joined = per_sample.join(labels.select("sample", label), "sample", "inner")
    return joined.groupBy(label).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_valid").cast("bigint").alias("n_valid"),
    ).select(
        label, "n_rows", "n_valid",
        (F.col("n_valid").cast("double") / F.col("n_rows").cast("double")).alias("valid_rate"),
    )
