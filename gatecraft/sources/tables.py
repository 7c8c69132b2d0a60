"""Loaders for the typed tables of a measurement warehouse.

A *tables directory* holds one Parquet dataset per table, named
``<table>.parquet``. Loaders only name columns; Catalyst prunes the scan to
the columns a query uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecraft.functions.nearest import FEATURES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per measured cell: scatter, markers, source file line and load time."""
    return read_table(spark, tables_dir, "readings")


def sample_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per loaded sample-sheet line, with its researchers field."""
    return read_table(spark, tables_dir, "sample_sheet")


def centroid_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved cluster tables: set_id, cluster_id, stored size and centre."""
    return read_table(spark, tables_dir, "centroid_sets")


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def sheet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_lines")


def summary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "summary_lines")


def centroid_set(spark: SparkSession, tables_dir: str, set_id: str) -> DataFrame:
    """One saved set as a cluster table (cluster_id, size, ly6c, cd11b, sca1)."""
    sets = centroid_sets(spark, tables_dir)
    return (
        sets.where(F.col("set_id") == set_id)
        .select(
            F.col("cluster_id").cast("int").alias("cluster_id"),
            F.col("size").cast("bigint").alias("size"),
            *[F.col(f).cast("double").alias(f) for f in FEATURES],
        )
    )
