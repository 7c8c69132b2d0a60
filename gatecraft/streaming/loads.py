"""Deliver a table load by load: as a folder of files that a stream reads in order."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

LOAD_COLUMN = "load"
# Files that a micro-batch takes at most. Results are kept per load, so they do not depend on it.
FILES_PER_BATCH = 64


def deliver(df: DataFrame, load: Column, folder: str, files: int | None = None) -> None:
    """Add the rows of ``df`` to ``folder`` in the order of ``load``; rows of one load share a file.

    A file holds as many consecutive loads as make a good size, or ``files``
    files are written, so their number follows the size of the table and not
    how many loads it came in. A stream takes files by their modification
    time, so the times are set in the order of the loads. Only file names pass
    through the driver.
    """
    spark = df.sparkSession
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())

    def delivered() -> dict[str, int]:
        found = fs.listStatus(root) if fs.exists(root) else ()
        return {f.getPath().getName(): f.getModificationTime() for f in found if f.getPath().getName().startswith("part-")}

    before = delivered()
    with_load = df.withColumn(LOAD_COLUMN, load)
    ranges = with_load.repartitionByRange(*([files] if files else []), LOAD_COLUMN)
    ranges.sortWithinPartitions(LOAD_COLUMN).drop(LOAD_COLUMN).write.mode("append").parquet(folder)
    # Names of one write begin with the number of the range.
    added = sorted(delivered().keys() - before.keys())
    start = max([int(time.time() * 1000) - len(added), *(t + 1 for t in before.values())])
    for i, name in enumerate(added):
        fs.setTimes(spark._jvm.org.apache.hadoop.fs.Path(root, name), start + i, -1)


def read_loads(spark: SparkSession, folder: str, schema: StructType,
               files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The delivered loads as a stream, in their order."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
