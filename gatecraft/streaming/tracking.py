"""Cluster centres that follow the arriving points day by day.

A day's points go to the nearest centre as the day before left it. So days are
worked on one after another, each in one aggregation over its points. For every
day and centre the stored row has the centre at the start of the day and the sums
of its points so far. Later loads of the same day add to these sums, so it does
not matter how a day is split into loads or micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatecraft.functions.dates import utc_day
from gatecraft.functions.nearest import FEATURES
from gatecraft.operators import clustering as km
from gatecraft.operators.gating import finite_markers, select_markers
from gatecraft.session import settings
from gatecraft.streaming.jobs import EPOCH_COLUMN, LOAD_TIME, start_batches, write_epoch

DEFAULT_DECAY = 0.9
# A task sends one row for each centre or day, and a stream's queries do not join small partitions by themselves.
FEW_ROWS = {"spark.sql.shuffle.partitions": "1"}
SCHEMA = ("day date, cluster_id int, old_weight double, old_x double, old_y double, old_z double, "
          "n_points bigint, sum_x double, sum_y double, sum_z double, weight double, x double, y double, z double")


@dataclass
class Tracked:
    """A centre on one day: as the day before left it, the day's points, and where they move it."""

    day: date | None
    cluster_id: int
    old_weight: float
    old_x: float
    old_y: float
    old_z: float
    n_points: int = 0
    sum_x: float = 0.0
    sum_y: float = 0.0
    sum_z: float = 0.0

    def moved(self, decay: float) -> tuple[float, float, float, float]:
        """The new weight and place."""
        old = (self.old_x, self.old_y, self.old_z)
        kept = decay * self.old_weight
        weight = kept + self.n_points
        if not self.n_points:
            return weight, *old
        return weight, *((kept * c + s) / weight for c, s in zip(old, (self.sum_x, self.sum_y, self.sum_z)))


def _state(spark: SparkSession, out_dir: str, epoch_id: int, centres: Sequence[tuple[int, km.Centre]]) -> list[Tracked]:
    """The centres on the last day before an epoch: one row for each."""
    if epoch_id:
        earlier = spark.read.schema(f"{SCHEMA}, {EPOCH_COLUMN} bigint").parquet(out_dir).where(F.col(EPOCH_COLUMN) < epoch_id)
        last = earlier.agg(F.max(F.struct("day", EPOCH_COLUMN)).alias("last")).first()["last"]
        if last:
            rows = earlier.where((F.col("day") == last["day"]) & (F.col(EPOCH_COLUMN) == last[EPOCH_COLUMN])).collect()
            return [Tracked(*r[:10]) for r in sorted(rows, key=lambda r: r["cluster_id"])]
    return [Tracked(None, cid, 0.0, *c) for cid, c in centres]


def stream_track_centres(readings: DataFrame, centres: Sequence[tuple[int, km.Centre]], out_dir: str, checkpoint: str,
                         decay: float = DEFAULT_DECAY, trigger: dict | None = None) -> StreamingQuery:
    """Move the centres by each day's points; read them with ``tracked_centres``.

    Loads come in the order of their time. Older points count less by ``decay``
    for each day with points.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        with settings(batch.sparkSession, FEW_ROWS):
            move(batch, epoch_id)

    def move(batch: DataFrame, epoch_id: int) -> None:
        points = batch.withColumn("day", utc_day(LOAD_TIME)).persist(StorageLevel.MEMORY_AND_DISK)
        state, done = _state(batch.sparkSession, out_dir, epoch_id, centres), []
        for day in sorted(r["day"] for r in points.select("day").distinct().collect()):
            if state[0].day != day:
                before = [(t.cluster_id, t.moved(decay)) for t in state]
                if state[0].day is None:
                    before = [(t.cluster_id, (t.old_weight, t.old_x, t.old_y, t.old_z)) for t in state]
                state = [Tracked(day, cid, *old) for cid, old in before]
            listed = [(t.cluster_id, (t.old_x, t.old_y, t.old_z)) for t in state]
            sums = km.assign(points.where(F.col("day") == day), listed).groupBy("cluster_id").agg(
                F.count(F.lit(1)), *map(F.sum, FEATURES)).collect()
            by_id = {t.cluster_id: t for t in state}
            for cid, n, x, y, z in sums:
                t = by_id[cid]
                t.n_points, t.sum_x, t.sum_y, t.sum_z = t.n_points + n, t.sum_x + x, t.sum_y + y, t.sum_z + z
            done += [(*astuple(t), *t.moved(decay)) for t in state]
        write_epoch(batch.sparkSession.createDataFrame(done, SCHEMA), epoch_id, out_dir)
        points.unpersist()

    return start_batches(finite_markers(select_markers(readings, keep=(LOAD_TIME,))), write, checkpoint, trigger)


def tracked_centres(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every centre on each day with points: its points that day, new weight and place."""
    newest = Window.partitionBy("day", "cluster_id").orderBy(F.col(EPOCH_COLUMN).desc())
    rows = spark.read.schema(f"{SCHEMA}, {EPOCH_COLUMN} bigint").parquet(out_dir)
    return rows.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").select(
        "day", "cluster_id", "n_points", "weight", *(F.col(c).alias(f) for c, f in zip("xyz", FEATURES)))
