"""The approximate jobs stay within their allowed rank errors of the exact answer."""

from __future__ import annotations

import math
from gatecraft.plans import clusters, common, trim


def d(values, rank):
    """The rank-th smallest value, 1-based."""
    return values[rank - 1]


def test_approx_marker_quantiles_within_bounds(spark, sf001):
    labelled = clusters.assign_nearest(spark, sf001).collect()
    values: dict[tuple[int, str], list[float]] = {}
    for r in labelled:
        for f in ("ly6c", "cd11b", "sca1"):
            values.setdefault((r.cluster_id, f), []).append(r[f])
    for v in values.values():
        v.sort()
    rows = clusters.approx_marker_quantiles(spark, sf001).collect()
    assert len(rows) == len(values)
    for r in rows:
        v = values[(r.cluster_id, r.marker)]
        n = len(v)
        assert r.n == n
        for p, q in ((0.05, r.q05), (0.5, r.q50), (0.95, r.q95)):
            lo = d(v, max(1, math.floor((p - 0.01) * n)))
            hi = d(v, min(n, math.ceil((p + 0.01) * n)))
            assert lo <= q <= hi


def test_bernoulli_sample_size_and_rows(spark, sf001):
    from collections import Counter

    from gatecraft.plans import plots

    labelled = Counter(tuple(r) for r in clusters.assign_nearest(spark, sf001)
                       .select("cluster_id", "ly6c", "cd11b", "sca1").collect())
    n, f = sum(labelled.values()), 1 / 25
    sample = plots.bernoulli_sample_points(spark, sf001).collect()
    assert abs(len(sample) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    drawn = Counter((r.cluster_id, r.ly6c, r.cd11b, r.sca1) for r in sample)
    assert all(r.size == 1 for r in sample)
    assert all(drawn[k] <= labelled[k] for k in drawn)
    again = plots.bernoulli_sample_points(spark, sf001).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, sample))


def test_band_narrowing_on_real_clusters_keeps_the_same_rows(spark, sf001):
    """Forcing the narrowing passes on real data (with repeated rows) changes nothing."""
    from collections import Counter

    pts = common.cached_points(spark, sf001)
    key = ("cluster_id", "export_file", "line_no", "loaded_at", "distance")
    narrowed = trim.run_trim(spark, pts, sf001, exact_rows=300)
    assert narrowed.trim.plan.passes > 0
    got = Counter(tuple(r) for r in narrowed.trim.kept.select(*key).collect())
    narrowed.trim.release()
    direct = trim.run_trim(spark, pts, sf001)
    assert direct.trim.plan.passes == 0
    expected = Counter(tuple(r) for r in direct.trim.kept.select(*key).collect())
    direct.trim.release()
    pts.unpersist()
    assert got == expected
