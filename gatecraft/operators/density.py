"""Points with hardly any other point nearby.

Marker space is cut into cells whose diagonal is shorter than the radius, so all
points of a cell are neighbours. In a cell with more than the wanted number of
neighbours no point is isolated; most points are ruled out by this count alone.
The others are compared with the boxes around the points of nearby cells. A box
that lies wholly within or beyond the radius needs no look at its points,
however many there are. Only boxes that the radius cuts through do.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecraft.functions.nearest import FEATURES
from gatecraft.joins import MAX_SENT_ROWS, small_side
from gatecraft.session import temporary_dir

DEFAULT_RADIUS = 0.0625
DEFAULT_NEIGHBOURS = 5
# Cells per radius. The diagonal of a cell is then 0.99 of the radius.
CELLS_PER_RADIUS = 1.75

CELL = ("cell_x", "cell_y", "cell_z")
BLOCK = ("block_x", "block_y", "block_z")


def _squares(terms: Sequence[Column]) -> Column:
    return reduce(add, (t * t for t in terms))


def with_cell(points: DataFrame, radius: float, features: Sequence[str] = FEATURES) -> DataFrame:
    """``points`` with their cell."""
    return points.withColumns({c: F.floor(F.col(f) * (CELLS_PER_RADIUS / radius)) for c, f in zip(CELL, features)})


def cell_boxes(points: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Each cell's number of points and the box around them.

    Two cells make the side of a block, which is longer than the radius.
    """
    return points.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n"), *(F.min(f).alias(f"low_{f}") for f in features),
        *(F.max(f).alias(f"high_{f}") for f in features)
    ).withColumns({b: F.floor(F.col(c) / 2) for b, c in zip(BLOCK, CELL)})


def write_isolated_points(points: DataFrame, path: str, radius: float = DEFAULT_RADIUS,
                          neighbours: int = DEFAULT_NEIGHBOURS, key: Sequence[str] = ("export_file", "line_no"),
                          keep: Sequence[str] = ("sample",), features: Sequence[str] = FEATURES,
                          max_sent_rows: int = MAX_SENT_ROWS) -> None:
    """Write the points with fewer than ``neighbours`` others within ``radius``.

    Each row of ``points`` has its own ``key``. The table in ``path`` has the key,
    the columns ``keep``, the three markers and ``n_neighbours``, the exact count.
    """
    spark, own = points.sparkSession, [f"own_{f}" for f in features]
    reach = F.lit(float(radius) ** 2)
    with temporary_dir(spark, "isolated-points") as folder:
        def stored(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{folder}/{name}")
            return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

        placed = stored(with_cell(points.select(*key, *keep, *features), radius, features), "points")
        boxes = stored(cell_boxes(placed, features), "boxes")
        sparse = boxes.where(F.col("n") <= neighbours).select(*CELL)
        lone = placed.join(small_side(sparse, max_sent_rows), list(CELL)).select(
            *key, *keep, *(F.col(f).alias(o) for f, o in zip(features, own)), *CELL)
        around = lone
        for cell, block in zip(CELL, BLOCK):
            around = around.withColumn(block, F.explode(F.array(*(F.floor(F.col(cell) / 2) + i for i in (-1, 0, 1)))))
        met = around.drop(*CELL).join(boxes, list(BLOCK))
        nearest = _squares([F.greatest(F.col(f"low_{f}") - F.col(o), F.col(o) - F.col(f"high_{f}"), F.lit(0.0))
                            for f, o in zip(features, own)])
        farthest = _squares([F.greatest(F.col(o) - F.col(f"low_{f}"), F.col(f"high_{f}") - F.col(o))
                             for f, o in zip(features, own)])
        # At most as many boxes as 27 blocks have cells are listed for a point.
        judged = stored(met.where(nearest <= reach).groupBy(*key, *keep, *own).agg(
            (F.sum(F.when(farthest <= reach, F.col("n")).otherwise(0)) - 1).alias("sure"),
            F.collect_list(F.when(farthest > reach, F.struct(*CELL))).alias("cut"),
        ).where(F.col("sure") < neighbours), "judged")
        cut = judged.select(*key, *own, F.explode("cut").alias("cell")).select(*key, *own, "cell.*")
        distance = _squares([F.col(f) - F.col(o) for f, o in zip(features, own)])
        more = placed.select(*CELL, *features).join(small_side(cut, max_sent_rows), list(CELL)).where(
            distance <= reach).groupBy(*key).agg(F.count(F.lit(1)).alias("more"))
        total = F.col("sure") + F.coalesce("more", F.lit(0))
        judged.join(more, list(key), "left").where(total < neighbours).select(
            *key, *keep, *(F.col(o).alias(f) for f, o in zip(features, own)), total.cast("bigint").alias("n_neighbours")
        ).write.mode("overwrite").parquet(path)
