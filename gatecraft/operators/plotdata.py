"""Reducing large clustering results to tables small enough to draw."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatecraft.functions.nearest import FEATURES
from gatecraft.joins import small_side
from gatecraft.session import ensure_checkpoint_dir, scratch_dir

# Default thinning step of the point plots and size divisor of the centroid plot.
DEFAULT_SCALE = 25
# The 2-D plot's axes always cover at least [0, 2].
AXIS_FLOOR = 0.0
AXIS_CEILING = 2.0


def labelled_points(assigned: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Plot-file layout: cluster_id, size 1, then the features."""
    return assigned.select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.lit(1).cast("bigint").alias("size"),
        *features,
    )


def with_position(df: DataFrame, order_by: Sequence[str | Column],
                  partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, … in ``order_by`` order without a single-task window.

    Rows are range-partitioned and sorted; each row's number is its index
    within its partition plus the count of all earlier partitions. The
    sorted table is checkpointed first so the counts and the indexes see the
    same partitions. Only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ordered = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    counts = ordered.groupBy("_part").count().collect()
    starts, running = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        starts.append((int(row["_part"]), running))
        running += int(row["count"])
    # One row per partition: a table whose size is bounded by the partition count.
    offsets = spark.createDataFrame(starts, "_part int, _start bigint")
    # monotonically_increasing_id is (partition << 33) + index within the partition.
    index = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.col("_start") + index + 1).cast("bigint"))
        .drop("_part", "_mono", "_start")
    )


def number_by_file(df: DataFrame, file: str, order_by: Sequence[str]) -> DataFrame:
    """Number rows 1, 2, … by ``file``, then ``order_by``, without storing or sorting them as a whole.

    The rows of each file are counted first, and files are numbered from these
    counts. Then every file's rows are ordered by themselves: a file is the
    export of one measured sample, so it fits in a task.
    """
    spark = df.sparkSession
    with_range = df.groupBy(file).agg(F.count(F.lit(1)).alias("_rows")).repartitionByRange(F.col(file)).withColumn(
        "_part", F.spark_partition_id())
    path = scratch_dir(spark, "file-counts")
    with_range.write.parquet(path)
    counts = spark.read.parquet(path)
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier_files = Window.partitionBy("_part").orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range of files.
    parts = counts.groupBy("_part").agg(F.sum("_rows").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier_parts), F.lit(0)).alias("_before"))
    starts = counts.join(F.broadcast(parts), "_part").select(
        file, (F.col("_before") + F.coalesce(F.sum("_rows").over(earlier_files), F.lit(0))).alias("_before"))
    place = F.row_number().over(Window.partitionBy(file).orderBy(*order_by))
    return df.withColumn("_place", place).join(small_side(starts), file).withColumn(
        "position", F.col("_before") + F.col("_place")).drop("_before", "_place")


def systematic_sample(positioned: DataFrame, step: int = DEFAULT_SCALE,
                      first: bool = False) -> DataFrame:
    """Every ``step``-th row: positions step, 2·step, … (2-D plot) or 1, step + 1, … (3-D plot)."""
    phase = (1 % step) if first else 0
    return positioned.where(F.col("position") % step == phase)


def feature_extents(points: DataFrame, x: str = "ly6c", y: str = "cd11b", z: str = "sca1") -> DataFrame:
    """True minimum and maximum per feature, and the 2-D plot's axis limits."""
    ext = points.agg(
        F.min(x).alias(f"min_{x}"), F.max(x).alias(f"max_{x}"),
        F.min(y).alias(f"min_{y}"), F.max(y).alias(f"max_{y}"),
        F.min(z).alias(f"min_{z}"), F.max(z).alias(f"max_{z}"),
    )
    return ext.select(
        "*",
        F.least(F.col(f"min_{x}"), F.lit(AXIS_FLOOR)).alias("x_lo"),
        F.greatest(F.col(f"max_{x}"), F.lit(AXIS_CEILING)).alias("x_hi"),
        F.least(F.col(f"min_{y}"), F.lit(AXIS_FLOOR)).alias("y_lo"),
        F.greatest(F.col(f"max_{y}"), F.lit(AXIS_CEILING)).alias("y_hi"),
    ).select(
        *[F.when(F.col(f"min_{x}").isNotNull(), F.col(c)).alias(c)
          for c in [f"min_{x}", f"max_{x}", f"min_{y}", f"max_{y}", f"min_{z}", f"max_{z}",
                    "x_lo", "x_hi", "y_lo", "y_hi"]]
    )


def centroid_weights(summary: DataFrame, scale: int = DEFAULT_SCALE,
                     features: Sequence[str] = FEATURES, keep_size: bool = False) -> DataFrame:
    """Marker weight per cluster: ``size div scale`` in integer arithmetic."""
    cols = [F.col("cluster_id")]
    if keep_size:
        cols.append(F.col("size"))
    cols.append(F.expr(f"size div {int(scale)}").cast("bigint").alias("weight"))
    return summary.select(*cols, *features)


def bernoulli_sample(df: DataFrame, key: Sequence[str], fraction: float = 1.0 / DEFAULT_SCALE,
                     seed: int = 0) -> DataFrame:
    """Each row kept with probability ``fraction``, decided by a hash of ``key`` and the seed.

    So the sample does not depend on how the rows are partitioned. Rows with
    equal keys are copies; they are numbered, and each is drawn on its own.
    """
    copy = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    drawn = F.pmod(F.xxhash64(*key, "_copy", F.lit(seed)), F.lit(1 << 40)) < int(fraction * (1 << 40))
    return df.withColumn("_copy", copy).where(drawn).drop("_copy")
