"""Removing week-to-week instrument drift by a control sample that should never change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatecraft.functions.dates import week_start
from gatecraft.functions.nearest import FEATURES
from gatecraft.joins import small_side


def weekly_shifts(control: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """How far the control's markers lie off in each week: its mean then less its mean over all weeks.

    One row for each ``week_start`` with control points: ``n_points`` and
    ``shift_<marker>`` columns. Points are summed up by week first, so all weeks
    together are a small table.
    """
    weeks = control.groupBy(week_start("acquired_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_points"), *(F.sum(f).alias(f) for f in features))
    # One row for each week, so one task can take them all.
    every = Window.partitionBy()
    return weeks.select("week_start", "n_points", *(
        (F.col(f) / F.col("n_points") - F.sum(f).over(every) / F.sum("n_points").over(every)).alias(f"shift_{f}")
        for f in features))


def correct_drift(points: DataFrame, shifts: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``points`` with their ``week_start`` and each marker less the shift of that week.

    Weeks without control points have no shift.
    """
    dated = points.withColumn("week_start", week_start("acquired_at"))
    shifted = dated.join(small_side(shifts.drop("n_points")), "week_start", "left")
    return shifted.withColumns({f: F.col(f) - F.coalesce(f"shift_{f}", F.lit(0.0)) for f in features}).drop(
        *(f"shift_{f}" for f in features))
