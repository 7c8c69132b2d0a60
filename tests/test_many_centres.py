"""Labelling with more centres than a generated expression holds."""

from __future__ import annotations

from gatecraft.operators import clustering as km


def test_labelling_takes_many_centres(spark):
    points = spark.range(2200).selectExpr("double(id) as ly6c", "0D as cd11b", "0D as sca1")
    centres = [(i + 1, (2.0 * i + 0.5, 0.0, 0.0)) for i in range(1100)]
    sizes = km.assign(points, centres).groupBy("cluster_id").count().collect()
    assert sorted(map(tuple, sizes)) == [(i + 1, 2) for i in range(1100)]
