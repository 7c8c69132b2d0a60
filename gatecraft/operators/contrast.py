"""Comparing groups of samples by rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compare_groups(values: DataFrame, group: str, item: str, value: str) -> DataFrame:
    """The Mann–Whitney comparison of every two groups, for each ``item``.

    ``values`` has one row for each sample and item. Returns ``<group>_a`` and
    ``<group>_b`` (a before b), the item, ``n_a`` and ``n_b`` samples,
    ``superiority`` (the fraction of pairs in which a's value is larger, equal
    ones counting half) and ``z``, corrected for ties; it is null if all values
    are equal. Samples with equal values are counted together before they are
    compared, and no pairs of samples are formed. The names of the groups, which
    are labels, are collected.
    """
    names = sorted(r[0] for r in values.select(group).distinct().collect())
    counts = values.groupBy(item, value).agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(F.col(group) == name).alias(f"n{i}") for i, name in enumerate(names)))
    below = Window.partitionBy(item).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select("*", *(F.coalesce(F.sum(f"n{i}").over(below), F.lit(0)).alias(f"below{i}") for i in range(len(names))))
    pair = f"struct<{group}_a:string,{group}_b:string,a:bigint,b:bigint,below:bigint>"
    pairs = F.array(*(
        F.struct(F.lit(names[a]), F.lit(names[b]), F.col(f"n{a}"), F.col(f"n{b}"), F.col(f"below{b}")).cast(pair)
        for a in range(len(names)) for b in range(a + 1, len(names)))).cast(f"array<{pair}>")
    rows = ranked.select(item, F.explode(pairs).alias("p"))
    a, b, tied = (F.col(c).cast("double") for c in ("a", "b", "tied"))
    sums = rows.select(item, "p.*").withColumn("tied", F.col("a") + F.col("b")).groupBy(f"{group}_a", f"{group}_b", item).agg(
        F.sum("a").alias("n_a"), F.sum("b").alias("n_b"), F.sum(a * (F.col("below") + b / 2)).alias("wins"),
        F.sum(tied * tied * tied - tied).alias("ties"))
    n_a, n_b = (F.col(c).cast("double") for c in ("n_a", "n_b"))
    n = n_a + n_b
    variance = n_a * n_b / 12 * (n + 1 - F.col("ties") / (n * (n - 1)))
    # With one value only, the ties take up the whole variance.
    same = F.col("ties") == n * n * n - n
    return sums.select(
        f"{group}_a", f"{group}_b", item, "n_a", "n_b", (F.col("wins") / (n_a * n_b)).alias("superiority"),
        F.when(~same, (F.col("wins") - n_a * n_b / 2) / F.sqrt(variance)).alias("z"))
