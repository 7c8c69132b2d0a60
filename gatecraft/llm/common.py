"""Helpers shared by the text operators: words, bound expressions and stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecraft.session import scratch_dir, settings

# The characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
# Lets Spark delete the shuffle files of a query when it ends, not when the driver's garbage collection finds them.
CLEAN_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Bytes of rows that a Python function is sent at once.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also inside lambda functions."""
    return F.transform(F.array(value), body)[0]


def whole_text(text: str | Column) -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    trimmed = F.btrim(whole_text(text), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, BLANK_RUN))


def stored(df: DataFrame, name: str, batch: int | None = None) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then restart from the written table when an executor is lost,
    and Spark plans their joins from the table's real size. The shuffle files of
    ``df`` are deleted at once, before the next step needs the disk. Python functions
    in ``df`` are sent about ``batch`` bytes of rows at a time, if given.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_dir(spark, name)
    with settings(spark, CLEAN_SHUFFLES | ({BATCH_BYTES: str(batch)} if batch else {})):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    """One of the tables in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")
