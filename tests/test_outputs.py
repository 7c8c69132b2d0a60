"""Written rankings and random samples do not depend on names or partitions."""

from __future__ import annotations

from gatecraft.operators.plotdata import bernoulli_sample
from gatecraft.plans import common
from gatecraft.plans.ranking import write_ranking


def test_ranking_in_several_files_keeps_order_and_tabs(spark, out_dir):
    # Made-up names, one of them with a tab in it.
    rows = [("Ann\tLee", 7), ("Bo", 9), *((f"R{i:03}", i % 5) for i in range(200))]
    ranked = spark.createDataFrame(rows, "researcher string, n_valid bigint").repartition(6)
    found = [tuple(r) for r in write_ranking(spark, ranked, f"{out_dir}/ranking").collect()]
    assert sorted(found) == sorted(rows)
    assert found[:2] == [("Bo", 9), ("Ann\tLee", 7)]
    assert [n for _, n in found] == sorted((n for _, n in rows), reverse=True)


def test_random_sample_is_the_same_in_any_partitioning(spark, sf0001):
    points = common.points(spark, sf0001)
    key = ("sample", "export_file", "line_no", "loaded_at")
    one, other = (sorted(map(tuple, bernoulli_sample(points.repartition(n), key, 0.2, 3).collect())) for n in (2, 7))
    assert one == other and one


def test_fits_cache_only_the_markers(spark, sf0001):
    assert common.cached_markers(spark, sf0001).columns == ["ly6c", "cd11b", "sca1"]
