"""Joining a large table with one that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with up to so many rows is sent to every task. Rows should hold a few numbers or names.
MAX_SENT_ROWS = 500_000


def small_side(df: DataFrame, max_rows: int = MAX_SENT_ROWS) -> DataFrame:
    """``df``, to be sent to every task if it has at most ``max_rows`` rows.

    A larger one takes part in a shuffled join, whose skewed partitions Spark
    splits. The rows are counted, so ``df`` should be a stored table or a small
    step from one.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
