"""Inputs shared by the jobs: points, starting centres and saved tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gatecraft.functions.nearest import FEATURES
from gatecraft.operators import clustering as km
from gatecraft.operators.gating import READING_KEY, select_markers
from gatecraft.sources import tables

# Saved centroid set that the fits start from unless told otherwise.
DEFAULT_START = "unit4"
# Rounds of a fit unless told otherwise.
DEFAULT_ROUNDS = 10


# A scan smaller than this is not worth a shuffle to spread it over more cores.
SPREAD_MIN_BYTES = 1024 * 1024


def spread(df: DataFrame) -> DataFrame:
    """Repartition a large scan that arrives in fewer splits than there are cores.

    A large input already has many splits and a small one is cheap to scan
    on a few cores, so only a big input stored in few splits (a few huge
    row groups, say) pays for the shuffle; the optimizer's size estimate
    decides.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.repartition(cores) if size >= SPREAD_MIN_BYTES else df


def points(spark: SparkSession, tables_dir: str, keep: Sequence[str] = READING_KEY) -> DataFrame:
    """Clustering input from the readings table: valid rows with all three markers."""
    return select_markers(tables.readings(spark, tables_dir), keep=keep)


def cached_points(spark: SparkSession, tables_dir: str, keep: Sequence[str] = READING_KEY) -> DataFrame:
    """``points`` spread over the cluster and persisted for repeated rounds."""
    return km.persist_points(spread(points(spark, tables_dir, keep)))


def cached_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the three markers of the points: all that a fit needs."""
    return cached_points(spark, tables_dir, keep=())


def start_centres(spark: SparkSession, tables_dir: str, set_id: str = DEFAULT_START) -> list[km.Centre]:
    """A saved set's centres in cluster_id order, as a fit's starting list."""
    table = tables.centroid_set(spark, tables_dir, set_id)
    return [c for _, c in km.centres_from_table(table)]


@dataclass
class Saved:
    """A saved cluster table held on the driver: ids, centres and stored sizes."""

    centres: list[tuple[int, km.Centre]]
    sizes: dict[int, int]

    @classmethod
    def from_table(cls, table: DataFrame) -> Saved:
        rows = table.select("cluster_id", "size", *FEATURES).collect()
        rows = sorted(rows, key=lambda r: r["cluster_id"])
        return cls(
            centres=[(int(r["cluster_id"]), tuple(float(r[f]) for f in FEATURES)) for r in rows],
            sizes={int(r["cluster_id"]): int(r["size"]) for r in rows},
        )

    @classmethod
    def from_rows(cls, rows: list[tuple]) -> Saved:
        return cls(
            centres=[(int(r[0]), tuple(float(v) for v in r[2:5])) for r in rows],
            sizes={int(r[0]): int(r[1]) for r in rows},
        )


def saved_table(spark: SparkSession, tables_dir: str, pts: DataFrame, saved: str | None,
                start: str = DEFAULT_START, rounds: int = DEFAULT_ROUNDS) -> Saved:
    """The trim's saved table: a named centroid set, or a fresh fit's summary."""
    if saved:
        return Saved.from_table(tables.centroid_set(spark, tables_dir, saved))
    rows = km.summarize(pts, start_centres(spark, tables_dir, start), rounds)
    return Saved.from_rows(rows)


def tie_order(df: DataFrame) -> list[str]:
    """The trim's tie order, limited to the columns the points carry."""
    from gatecraft.operators.trimming import TIE_ORDER

    return [c for c in TIE_ORDER if c == "distance" or c in df.columns]


def current_labels(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """``sample -> label`` from each sample's current sheet row."""
    from gatecraft.operators.attribution import current_rows

    return current_rows(tables.sample_sheet(spark, tables_dir)).select("sample", label)


