"""Whole jobs against plain versions of them, on the smallest tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from gatecraft.plans import clusters, full, ranking, steps, trim
from tests.compare import duck, rows_of, same_multiset

VALID = """select ly6c, cd11b, sca1 from readings where fsc_a between 0 and 150000 and ssc_a between 0 and 150000
           and ly6c is not null and cd11b is not null and sca1 is not null"""


@pytest.fixture(scope="module")
def points(sf0001):
    return np.array(duck(sf0001).execute(VALID).fetchall())


@pytest.fixture(scope="module")
def start(sf0001):
    return np.array(duck(sf0001).execute(
        "select ly6c, cd11b, sca1 from centroid_sets where set_id = 'unit4' order by cluster_id").fetchall())


def distances(points, centres):
    squares = (points[:, None] - centres[None]) ** 2
    return squares[..., 0] + squares[..., 1] + squares[..., 2]


def fit(points, centres, rounds=10):
    for _ in range(rounds):
        own = distances(points, centres).argmin(1)
        centres = np.array([points[own == i].mean(0) for i in range(len(centres)) if (own == i).any()])
    return centres


def summary(points, centres):
    sizes = np.bincount(distances(points, centres).argmin(1), minlength=len(centres))
    return [(i + 1, int(n), *c) for i, (n, c) in enumerate(zip(sizes, centres.tolist())) if n]


def trimmed(points, table):
    to_centre = np.sqrt(distances(points, np.array([r[2:] for r in table])))
    own, kept = to_centre.argmin(1), []
    for i, row in enumerate(table):
        members, far = points[own == i], to_centre[own == i, i]
        order = np.lexsort((*members.T[::-1], far))
        kept.append(members[order[:math.floor(row[1] * 0.9)]])
    return np.concatenate(kept)


def same(found, expected):
    ok, why = same_multiset(rows_of(found), rows_of(expected))
    assert ok, why


def test_iterated_trim(spark, sf0001, points, start):
    expected, table = [], summary(points, fit(points, start))
    for turn in (1, 2, 3):
        points = trimmed(points, table)
        table = summary(points, fit(points, start))
        expected += [(turn, *r) for r in table]
    same(trim.iterated_trim(spark, sf0001).collect(), expected)


def test_trimmed_points_plot_file(spark, sf0001, points, start, out_dir):
    kept = trimmed(points, summary(points, fit(points, start)))
    labels = distances(kept, fit(kept, start)).argmin(1) + 1
    expected = [(int(c), 1, *p) for c, p in zip(labels, kept.tolist())]
    same(trim.trimmed_points_plot_file(spark, sf0001, output=out_dir).collect(), expected)
    lines = [r.value.split("\t") for r in spark.read.text(out_dir).collect()]
    same([(int(c), int(n), *map(float, p)) for c, n, *p in lines], expected)


def test_kmeans_until_converged(spark, sf0001, points, start):
    rounds, centres = 0, start
    while rounds < 100:
        moved, rounds = fit(points, centres, 1), rounds + 1
        still = moved.shape == centres.shape and np.abs(moved - centres).max() <= 1e-12
        centres = moved
        if still:
            break
    same(clusters.kmeans_until_converged(spark, sf0001).collect(), [(*r, rounds) for r in summary(points, centres)])


@pytest.mark.parametrize("job", [clusters.kmeans_random_start, clusters.kmeans_forgy_start])
def test_sizes_after_a_random_start(spark, sf0001, points, job):
    found = sorted(job(spark, sf0001).collect())
    assert 1 <= len(found) <= 4 and sum(r["size"] for r in found) == len(points)
    centres = np.array([[r["ly6c"], r["cd11b"], r["sca1"]] for r in found])
    assert [r["size"] for r in found] == [r[1] for r in summary(points, centres)]


def test_attach_trim_quota(spark, sf0001, points):
    saved = duck(sf0001).execute("select cluster_id, size, ly6c, cd11b, sca1 from centroid_sets where set_id = 'unit4' order by 1").fetchall()
    own = distances(points, np.array([r[2:] for r in saved])).argmin(1)
    expected = Counter((saved[i][0], math.floor(saved[i][1] * 0.9)) for i in own)
    assert Counter((r["cluster_id"], r["quota"]) for r in steps.attach_trim_quota(spark, sf0001).collect()) == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drop_header_rows(spark, data_root, scale):
    lines = duck(f"{data_root}/{scale}").execute("select export_file, line_no, line from export_lines").fetchall()
    expected = [(f, n, t.strip()) for f, n, t in lines if t.strip() and [*t.strip().split(","), ""][1] != "FSC-A"]
    assert len(expected) < len(lines)
    same(steps.drop_header_rows(spark, f"{data_root}/{scale}").collect(), expected)


def parsed(rows, kinds):
    return [tuple(kind(v) for kind, v in zip(kinds, r["line"].split("\t"))) for r in sorted(rows, key=lambda r: r["line_no"])]


def test_written_tables_hold_the_results(spark, sf0001):
    found = steps.sink_ranking(spark, sf0001).collect()
    assert parsed(found, (str, int)) == [tuple(r) for r in ranking.researcher_ranking(spark, sf0001).collect()]
    found = steps.sink_cluster_table(spark, sf0001).collect()
    assert parsed(found, (int, int, float, float, float)) == sorted(map(tuple, clusters.cluster_summary(spark, sf0001).collect()))


def test_trims_leave_nothing_cached_or_stored(spark, sf0001):
    spark.catalog.clearCache()
    for job in (trim.trim_and_recluster, trim.warm_start_trim_and_recluster, trim.cluster_radius,
                trim.trim_vs_refit_crosstab, trim.approx_trim_outliers, clusters.cluster_summary_per_experiment):
        assert job(spark, sf0001).count() > 0
        assert not spark._jsc.getPersistentRDDs(), job.__name__
