"""Range gate over scatter values and the per-sample counts built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecraft.functions.gate import (
    DEFAULT_HIGH,
    DEFAULT_LOW,
    gate_failures,
    valid_flag,
    valid_reading,
)
from gatecraft.functions.nearest import FEATURES

# Columns that identify one delivered reading.
READING_KEY = ("sample", "export_file", "line_no", "loaded_at")


def range_gate(df: DataFrame, low: int = DEFAULT_LOW, high: int = DEFAULT_HIGH,
               fsc: str = "fsc_a", ssc: str = "ssc_a") -> DataFrame:
    """Rows whose two scatter values are non-NULL and within [low, high]."""
    return df.where(valid_reading(fsc, ssc, low, high))


def flag_valid(df: DataFrame, low: int = DEFAULT_LOW, high: int = DEFAULT_HIGH,
               keep: Sequence[str] = ("sample", "export_file", "line_no", "loaded_at"),
               fsc: str = "fsc_a", ssc: str = "ssc_a") -> DataFrame:
    """Every row, with ``valid`` = 1 when it passes the gate and 0 otherwise."""
    return df.select(*keep, valid_flag(fsc, ssc, low, high).alias("valid"))


def count_valid(df: DataFrame, key: str = "sample", low: int = DEFAULT_LOW,
                high: int = DEFAULT_HIGH, fsc: str = "fsc_a", ssc: str = "ssc_a") -> DataFrame:
    """Valid rows per key; keys whose rows are all invalid get 0.

    A partial count runs before the shuffle, so each task sends one row per
    key it saw, however many readings a hot sample holds.
    """
    return df.groupBy(key).agg(
        F.count_if(valid_reading(fsc, ssc, low, high)).cast("bigint").alias("n_valid")
    )


def gate_rejections(df: DataFrame, key: str = "sample", low: int = DEFAULT_LOW,
                    high: int = DEFAULT_HIGH) -> DataFrame:
    """Per key: all rows, valid rows, and rows failing each scatter limit."""
    fails = gate_failures("fsc_a", "ssc_a", low, high)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(valid_reading("fsc_a", "ssc_a", low, high)).cast("bigint").alias("n_valid"),
        *[F.count_if(cond).cast("bigint").alias(f"n_{name}") for name, cond in fails.items()],
    )


def select_markers(df: DataFrame, low: int = DEFAULT_LOW, high: int = DEFAULT_HIGH,
                   features: Sequence[str] = FEATURES,
                   keep: Sequence[str] = READING_KEY) -> DataFrame:
    """Clustering input: valid rows with every feature non-NULL, as points.

    The gate and the NULL checks are plain filters, so they reach the
    Parquet scan as pushed filters and only the needed columns are read.
    """
    gated = range_gate(df, low, high)
    for f in features:
        gated = gated.where(F.col(f).isNotNull())
    return gated.select(*keep, *[F.col(f).cast("double").alias(f) for f in features])


def finite_markers(points: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """The points whose markers are all finite numbers."""
    for f in features:
        points = points.where(~F.isnan(f) & (F.abs(f) < float("inf")))
    return points
