"""Hand-worked cases: gate boundaries, ties, empty clusters, quotas, sampling.

Points and centres are given by their first feature; the other two are 0.
All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gatecraft.operators import attribution as att
from gatecraft.operators import clustering as km
from gatecraft.operators import gating, plotdata
from gatecraft.plans.ranking import ranking
from gatecraft.sources import lines as ln

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def pts_1d(spark, xs, with_key=True):
    rows = [("s", "f", i + 1, T0, float(x), 0.0, 0.0) for i, x in enumerate(xs)]
    return spark.createDataFrame(
        rows, "sample string, export_file string, line_no bigint, loaded_at timestamp, "
              "ly6c double, cd11b double, sca1 double")


def c1d(*xs):
    return [(float(x), 0.0, 0.0) for x in xs]


# ------------------------------------------------------------------ case A

SHEET = [
    "sample,date,experiment,day,subject,kind,instrument,researchers",
    "s1,2020-01-01,e1,1,m1,k,i1,Ann; Bob",
    "s2,2020-01-02,e1,2,m2,k,i1,Bob",
    "s3,2020-01-03,e2,1,m3,k,i2,Cy",
    "s4,2020-01-04,e2,2,m4,k,i2,Dee",
    "s5,2020-01-05,e2,3,m5,k,i2,Abe",
]
EXPORT_A = [
    "sample,FSC-A,SSC-A,c3,c4,c5,SCA1,CD11b,c8,c9,c10,Ly6C",
    "s1,0,0,0,0,0,0.25,0.5,0,0,0,0.75",
    "s1,150000,150000,0,0,0,1,1,0,0,0,1",
    "s1,150001,5,0,0,0,1,1,0,0,0,1",
    "s2,10,10,0,0,0,1,1,0,0,0,1",
    "s2,10,-1,0,0,0,1,1,0,0,0,1",
]
EXPORT_B = [
    "s5,7,7,0,0,0,2,2,0,0,0,2,9",
    "sample,FSC-A,SSC-A,c3,c4,c5,SCA1,CD11b,c8,c9,c10,Ly6C,c12",
    "s5,8,8,0,0,0,2,2,0,0,0,2,9",
    "s3,-1,10,0,0,0,2,2,0,0,0,2,9",
    "s3,10,150001,0,0,0,2,2,0,0,0,2,9",
    "s9,1,1,0,0,0,2,2,0,0,0,2,9",
]


def lines_df(spark, files: dict[str, list[str]], file_col: str):
    rows = [(f, i + 1, line) for f, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, f"{file_col} string, line_no bigint, line string")


def test_case_a_scan_gate_and_ranking(spark):
    sheet = ln.scan_experiments(lines_df(spark, {"e.csv": SHEET}, "sheet_file"))
    export = lines_df(spark, {"a.csv": EXPORT_A, "b.csv": EXPORT_B}, "export_file")
    readings = ln.scan_measurements(export)
    assert readings.count() == 10
    assert gating.range_gate(readings).count() == 6
    first = gating.select_markers(readings, keep=("export_file", "line_no")).orderBy(
        "export_file", "line_no").first()
    assert (first.ly6c, first.cd11b, first.sca1) == (0.75, 0.5, 0.25)
    counts = {r.sample: r.n_valid for r in gating.count_valid(readings).collect()}
    assert counts == {"s1": 2, "s2": 1, "s3": 0, "s5": 2, "s9": 1}
    ranked = ranking(sheet, readings).orderBy(*att.ranking_order()).collect()
    assert [(r.researcher, r.n_valid) for r in ranked] == [("Bob", 3), ("Abe", 2), ("Ann", 2), ("Cy", 0)]


@pytest.mark.parametrize("field,names", [
    ("A;B; C", ["A;B", "C"]),
    ("A; A", ["A", "A"]),
    ("", [""]),
    (None, [""]),
    ("  Ann; Bob; ", ["Ann", "Bob;"]),
])
def test_researcher_splitting(spark, field, names):
    df = spark.createDataFrame([("s", field)], "sample string, researchers string")
    got = [r.researcher for r in att.explode_names(df).orderBy("position").collect()]
    assert got == names


def test_one_valid_row_counts_one(spark):
    sheet = spark.createDataFrame([("s", "Solo")], "sample string, researchers string")
    readings = spark.createDataFrame([("s", 5, 5)], "sample string, fsc_a bigint, ssc_a bigint")
    assert [tuple(r) for r in ranking(sheet, readings).collect()] == [("Solo", 1)]


def test_null_scatter_is_invalid(spark):
    df = spark.createDataFrame([("s", None, 5), ("s", 5, None), ("s", 0, 150000)],
                               "sample string, fsc_a bigint, ssc_a bigint")
    assert [r.valid for r in gating.flag_valid(df, keep=("sample",)).collect()] == [0, 0, 1]


def test_malformed_measurement_lines_are_quarantined(spark):
    export = lines_df(spark, {"x.csv": [
        "sample,FSC-A,SSC-A,c3,c4,c5,SCA1,CD11b,c8,c9,c10,Ly6C",
        "s1,1.5,0,0,0,0,1,1,0,0,0,1",
        "s1,1,2,3",
        "s1,1,2,0,0,0,nan,1,0,0,0,1",
        "s1,1,2,0,0,0,1e999,1,0,0,0,1",
        "",
        "s1,1,2,0,0,0,1.5e-05,8.750000E-01,0,0,0,.5\r",
    ]}, "export_file")
    bad = {r.line_no: r.reason for r in ln.quarantine_export_lines(export).collect()}
    assert bad == {2: "scatter", 3: "short", 4: "marker", 5: "marker"}
    ok = ln.scan_measurements(export).collect()
    assert len(ok) == 1 and ok[0].sca1 == 1.5e-05 and ok[0].cd11b == 0.875 and ok[0].ly6c == 0.5


def test_sheet_lines_bom_quotes_and_field_counts(spark):
    sheet = lines_df(spark, {"s.csv": [
        "﻿sample,date,experiment,day,subject,kind,instrument,researchers",
        "s1,d,e,1,m,k,i,\"Ann; Bob\"",
        "s2,d,e,1,m,k,i,Ann, Bob",
        "s3,d,e,1,m,k,Ann",
        "   ",
    ]}, "sheet_file")
    ok = ln.scan_experiments(sheet).collect()
    assert [(r.sample, r.researchers) for r in ok] == [("s1", "\"Ann; Bob\"")]
    bad = {r.line_no: r.n_fields for r in ln.quarantine_sheet_lines(sheet).collect()}
    assert bad == {3: 9, 4: 7}


def test_malformed_cluster_table_fails(spark):
    good = spark.createDataFrame([("/data/results/x/part-00000", 1, "1\t3\t8.750000E-01\t0.5\t1 ")],
                                 "path string, line_no bigint, line string")
    row = ln.scan_cluster_table(good).collect()[0]
    assert (row.set_id, row.cluster_id, row.size, row.ly6c) == ("x", 1, 3, 0.875)
    bad = spark.createDataFrame([("/data/results/x/part-00000", 1, "1\t3\t0.5\t0.5")],
                                "path string, line_no bigint, line string")
    with pytest.raises(Exception):
        ln.scan_cluster_table(bad).collect()


# ------------------------------------------------------------- cases B to D

def test_case_b_tie_goes_to_lowest_id(spark):
    labelled = km.assign(pts_1d(spark, [1]), km.numbered(c1d(0, 2)), distance_col="distance").first()
    assert (labelled.cluster_id, labelled.distance) == (1, 1.0)


def summary(spark, xs, start, rounds):
    return km.summarize(pts_1d(spark, xs), c1d(*start), rounds)


def test_case_c1_empty_cluster_dropped_and_ids_close_up(spark):
    rows = summary(spark, [0, 2, 10, 12], [1, 100, 9], 10)
    assert rows == [(1, 2, 1.0, 0.0, 0.0), (2, 2, 11.0, 0.0, 0.0)]


def test_case_c2_final_pass_leaves_gap(spark):
    rows = summary(spark, [0, 2, 10, 12], [1, 100, 9], 0)
    assert rows == [(1, 2, 1.0, 0.0, 0.0), (3, 2, 9.0, 0.0, 0.0)]


def test_case_d1_centres_lag_sizes(spark):
    rows = summary(spark, [0, 2, 3, 10], [0, 3], 1)
    assert rows == [(1, 2, 0.0, 0.0, 0.0), (2, 2, 5.0, 0.0, 0.0)]


def test_case_d2_converges(spark):
    rows = summary(spark, [0, 2, 3, 10], [0, 3], 10)
    assert rows == [(1, 3, 5 / 3, 0.0, 0.0), (2, 1, 10.0, 0.0, 0.0)]


def test_no_points_gives_empty_summary(spark):
    empty = pts_1d(spark, []).where(F.lit(False))
    assert km.summarize(empty, c1d(0, 1), 10) == []
    assert km.summary_frame(spark, []).count() == 0


def test_until_converged_stops_with_means(spark):
    fit = km.kmeans_until_converged(pts_1d(spark, [0, 2, 3, 10]), c1d(0, 3))
    assert fit.centres == c1d(5 / 3, 10) and fit.rounds < 100


def test_fit_many_equals_separate_fits(spark):
    pts = pts_1d(spark, [0, 2, 3, 10, 11, 40])
    together = km.fit_many(pts, {"a": c1d(0, 3), "b": c1d(1, 100, 9)}, 5)
    assert together["a"].centres == km.kmeans(pts, c1d(0, 3), 5).centres
    assert together["b"].centres == km.kmeans(pts, c1d(1, 100, 9), 5).centres


# ------------------------------------------------------------------- case E

E_POINTS = list(range(1, 11)) + list(range(101, 112)) + [200]


def test_case_e3_refit_counts_retained_points(spark):
    kept = pts_1d(spark, list(range(1, 10)) + list(range(101, 110)))
    assert km.summarize(kept, c1d(0, 100), 10) == [(1, 9, 5.0, 0.0, 0.0), (2, 9, 105.0, 0.0, 0.0)]


# ------------------------------------------------------------------- case F

def test_case_f1_sampling_phase(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 61)], "k int")
    pos = plotdata.with_position(df.repartition(5), ["k"], partitions=4)
    assert [r.k for r in plotdata.systematic_sample(pos, 25).orderBy("k").collect()] == [25, 50]
    assert [r.k for r in plotdata.systematic_sample(pos, 25, first=True).orderBy("k").collect()] == [1, 26, 51]
    assert sorted(r.position for r in pos.collect()) == list(range(1, 61))
    assert all(r.k == r.position for r in pos.collect())


def test_case_f2_extents_and_axis_limits(spark):
    ext = plotdata.feature_extents(pts_1d(spark, [0, 1.5, 0.5])).first()
    assert (ext.min_ly6c, ext.max_ly6c, ext.x_lo, ext.x_hi) == (0.0, 1.5, 0.0, 2.0)
    none = plotdata.feature_extents(pts_1d(spark, [1]).where(F.lit(False))).first()
    assert all(v is None for v in none)


def test_case_f3_integer_weight(spark):
    s = spark.createDataFrame([(1, 60, 0.0, 0.0, 0.0), (2, 24, 0.0, 0.0, 0.0)], km.SUMMARY_SCHEMA)
    assert [r.weight for r in plotdata.centroid_weights(s).orderBy("cluster_id").collect()] == [2, 0]


def test_current_rows_tie_breaks(spark):
    rows = [
        ("s", "A", "f1", dt.datetime(2026, 1, 1)),
        ("s", "B", "f2", dt.datetime(2026, 1, 1)),
        ("s", None, "f2", dt.datetime(2026, 1, 1)),
        ("t", "C", "f1", dt.datetime(2026, 1, 2)),
        ("t", "D", "f9", dt.datetime(2026, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "sample string, researchers string, sheet_file string, listed_at timestamp")
    got = {r.sample: r.researchers for r in att.current_rows(df).collect()}
    assert got == {"s": None, "t": "C"}


# ------------------------------------------------------------------ grouped cost


def test_grouped_cost_per_group_with_null_key_and_empty_centre(spark):
    from gatecraft.operators.grouped_kmeans import grouped_cost, grouped_summary

    rows = [("a", 0.0), ("a", 1.0), ("a", 10.0), ("a", 11.0),
            (None, 1.0), (None, 3.0),
            ("b", 5.0)]
    pts = spark.createDataFrame(
        [(g, x, 0.0, 0.0) for g, x in rows], "g string, ly6c double, cd11b double, sca1 double")
    start = c1d(0, 10)
    cost = {(r["g"], r["cluster_id"]): (r["size"], r["sse"])
            for r in grouped_cost(pts, "g", start, rounds=3).collect()}
    # a: centres 0.5 and 10.5; None: both points nearest 0, centre 2;
    # b: one point, the centre at 10 wins nothing and is dropped.
    assert cost == {("a", 1): (2, 0.5), ("a", 2): (2, 0.5),
                    (None, 1): (2, 2.0), ("b", 1): (1, 0.0)}
    sizes = {(r["g"], r["cluster_id"]): r["size"]
             for r in grouped_summary(pts, "g", start, rounds=3).collect()}
    assert sizes == {k: v[0] for k, v in cost.items()}
