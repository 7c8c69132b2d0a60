"""Plan shape: no Python in the hot path, filters at the scan, no shuffle to label."""

from __future__ import annotations

from gatecraft.operators import clustering as km
from gatecraft.plans import clusters, common, ranking


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_gate_reaches_the_parquet_scan(spark, sf0001):
    text = formatted(spark, common.points(spark, sf0001))
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    for term in ("IsNotNull(fsc_a)", "GreaterThanOrEqual(fsc_a,0)", "LessThanOrEqual(fsc_a,150000)",
                 "GreaterThanOrEqual(ssc_a,0)", "LessThanOrEqual(ssc_a,150000)", "IsNotNull(ly6c)"):
        assert term in pushed
    schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    # Only the columns the points use are read.
    assert "fsc_h" not in schema and "cd45" not in schema and "acquired_at" not in schema


def test_labelling_has_no_shuffle_and_no_python(spark, sf0001):
    df = clusters.assign_with_distance(spark, sf0001)
    plan = plan_text(df)
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_ranking_aggregates_before_the_join(spark, sf0001):
    from gatecraft.sources import tables

    ranked = ranking.ranking(tables.sample_sheet(spark, sf0001), tables.readings(spark, sf0001))
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    # The readings side reaches the join as one row per sample.
    assert "Aggregate [sample" in plan[join_at:]
    assert not any(node in plan_text(ranked) for node in PYTHON_NODES)


def test_round_plan_does_not_grow(spark, sf0001):
    pts = common.points(spark, sf0001)
    start = common.start_centres(spark, sf0001)
    first = km.centroid_means(pts, km.numbered(start))
    later = km.centroid_means(pts, km.numbered(km.kmeans(pts, start, 3).centres))
    assert len(plan_text(first)) > 0.5 * len(plan_text(later))
    assert len(plan_text(later)) < 2 * len(plan_text(first))


def test_points_are_aggregated_once_for_all_fits(spark, sf0001):
    points = common.points(spark, sf0001, keep=())
    starts = [common.start_centres(spark, sf0001, name) for name in ("unit4", "unit5", "gap3")]
    means = km._means_of_fits(points, starts, km.FEATURES)
    plan = means._jdf.queryExecution().optimizedPlan().toString()
    # Rows are copied for each fit only above the first aggregation.
    assert plan.count("Aggregate") == 2 and plan.index("Generate") < plan.rindex("Aggregate")
    for i, start in enumerate(starts):
        own = km.centroid_means(points, km.numbered(start)).collect()
        assert sorted(r[1:] for r in means.where(f"_fit = {i}").collect()) == sorted(tuple(r) for r in own)
