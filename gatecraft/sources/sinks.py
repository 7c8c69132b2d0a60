"""Writers for result tables.

A cluster summary is written as one headerless tab-separated file. Rankings
and point tables grow with the data and are written as ordered part files, so
no single task has to write them all. Writes use
``mode("overwrite")``: a rerun replaces the earlier output, and an
interrupted run leaves nothing that a rerun would append to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def tsv_line(columns: Sequence[str]) -> Column:
    """Tab-joined text of ``columns``.

    Integers print in plain decimal; doubles print in a form that parses
    back to the same value.
    """
    return F.concat_ws("\t", *[F.col(name).cast("string") for name in columns])


def write_tsv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    order_by: Sequence[str | Column],
    single_file: bool = True,
) -> None:
    """Write ``columns`` as headerless TSV lines, in ``order_by`` order.

    With ``single_file`` the rows go to one task and are sorted there, so the
    one part file is in order. Otherwise the rows are range-partitioned and
    sorted: part files in name order, read one after another, are in order.
    """
    if single_file:
        out = df.repartition(1).sortWithinPartitions(*order_by)
    else:
        out = df.orderBy(*order_by)
    out.select(tsv_line(columns).alias("value")).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a result table as Parquet, replacing an earlier one."""
    df.write.mode("overwrite").parquet(path)


def read_tsv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written TSV output, numbered from 1 in file order."""
    from gatecraft.sources.lines import read_text_lines

    return read_text_lines(spark, path, file_col="path")
