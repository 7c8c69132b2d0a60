"""Crediting researchers with the valid readings of the samples listed for them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatecraft.functions.names import name_pieces, person_key, spellings


def explode_names(df: DataFrame, col: str = "researchers", key: str = "sample",
                  with_position: bool = True) -> DataFrame:
    """One row per listed name: ``key``, ``researcher`` and its 1-based ``position``.

    Repeated rows and repeated names give repeated rows; a NULL, empty or
    blank field gives one row with the empty name.
    """
    exploded = df.select(key, F.posexplode(name_pieces(col)).alias("pos", "researcher"))
    cols = [key, "researcher"]
    if with_position:
        cols.append((F.col("pos") + 1).cast("int").alias("position"))
    return exploded.select(*cols)


def listings(sheet: DataFrame, col: str = "researchers", key: str = "sample") -> DataFrame:
    """Listings per (researcher, sample): how many (sheet row, name) pairs exist.

    Collapsing repeated listings before the join keeps the join input small
    while crediting each listing once, as the ranking requires.
    """
    names = explode_names(sheet, col, key, with_position=False)
    return names.groupBy("researcher", key).agg(F.count(F.lit(1)).alias("n_listings"))


def credit_samples(names: DataFrame, counts: DataFrame, key: str = "sample",
                   value: str = "n_valid") -> DataFrame:
    """Inner join of listings to per-sample counts: (researcher, sample, n_listings, value, credit).

    Both sides are already aggregated to one row per key (or per name and
    key), so the join moves a few rows per sample rather than the readings.
    """
    joined = names.join(counts, key, "inner")
    return joined.select(
        "researcher",
        key,
        F.col("n_listings").cast("bigint").alias("n_listings"),
        F.col(value).cast("bigint").alias(value),
        (F.col("n_listings") * F.col(value)).cast("bigint").alias("credit"),
    )


def total_per_researcher(credits: DataFrame, value: str = "credit",
                         out: str = "n_valid") -> DataFrame:
    return credits.groupBy("researcher").agg(F.sum(value).cast("bigint").alias(out))


def ranking_order(value: str = "n_valid") -> list[Column]:
    """Count descending, then name ascending by code point (binary string order)."""
    return [F.col(value).desc(), F.col("researcher").asc()]


def rank_researchers(totals: DataFrame, value: str = "n_valid") -> DataFrame:
    return totals.orderBy(*ranking_order(value))


def current_rows(sheet: DataFrame, key: str = "sample", ties: Sequence[str] = ()) -> DataFrame:
    """Each sample's current sheet row.

    The current row has the greatest ``listed_at``, then the greatest
    ``sheet_file``, then the lowest ``researchers``, then the lowest columns
    ``ties`` (NULL lowest); identical repeated rows collapse into one. A ``row_number() = 1`` filter lets Spark
    plan a group limit, so each task keeps one row per sample before the
    shuffle.
    """
    order = Window.partitionBy(key).orderBy(
        F.col("listed_at").desc(),
        F.col("sheet_file").desc(),
        *(F.col(c).asc_nulls_first() for c in ("researchers", *ties)),
    )
    return (
        sheet.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def directory(sheet: DataFrame, counts: DataFrame, key: str = "sample", value: str = "n_valid") -> DataFrame:
    """One row per person: the usual spelling, all spellings, the samples and their summed ``value``.

    ``counts`` has one row per ``key``. A sample counts once for each person
    listed for it; samples without counts add 0. The usual spelling is the one
    listed on the most samples, the lowest by code point among equals.
    """
    listed = sheet.select(key, F.explode(spellings()).alias("spelling")).distinct()
    people = listed.select("spelling").distinct().withColumn("person", person_key("spelling"))
    listed = listed.join(people, "spelling")
    names = listed.groupBy("person", "spelling").agg(F.count(F.lit(1)).alias("n")).groupBy("person").agg(
        F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("researcher"),
        F.sort_array(F.collect_list("spelling")).alias("spellings"))
    totals = listed.select("person", key).distinct().join(counts, key, "left").groupBy("person").agg(
        F.count(F.lit(1)).alias("n_samples"), F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(value))
    return names.join(totals, "person").select("researcher", "spellings", "n_samples", value)
