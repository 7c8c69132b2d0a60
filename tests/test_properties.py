"""Property tests: the Spark operators agree with brute-force Python versions.

The inputs are small generated point sets; values are multiples of 1/8 so
that sums are exact and ties are common.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gatecraft.operators import clustering as km

coord = st.integers(min_value=0, max_value=24).map(lambda v: v / 8)
point = st.tuples(coord, coord, coord)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, pts, partitions=3):
    rows = [("s", "f", i + 1, None, *p) for i, p in enumerate(pts)]
    df = spark.createDataFrame(
        rows, "sample string, export_file string, line_no bigint, loaded_at timestamp, "
              "ly6c double, cd11b double, sca1 double")
    return df.repartition(partitions)


def d2(p, c):
    return sum((a - b) * (a - b) for a, b in zip(p, c))


def nearest(p, centres):
    best = None
    for pos, c in enumerate(centres, 1):
        d = d2(p, c)
        if best is None or d < best[0]:
            best = (d, pos)
    return best


def brute_summary(pts, start, rounds):
    centres = [tuple(c) for c in start]
    for _ in range(rounds):
        groups: dict[int, list] = {}
        for p in pts:
            groups.setdefault(nearest(p, centres)[1], []).append(p)
        centres = [
            tuple(sum(v[i] for v in groups[pos]) / len(groups[pos]) for i in range(3))
            for pos in range(1, len(centres) + 1) if pos in groups
        ]
    sizes: dict[int, int] = {}
    for p in pts:
        pos = nearest(p, centres)[1]
        sizes[pos] = sizes.get(pos, 0) + 1
    return [(pos, sizes[pos], *c) for pos, c in enumerate(centres, 1) if sizes.get(pos, 0) > 0]


@SETTINGS
@given(pts=st.lists(point, min_size=1, max_size=40), start=st.lists(point, min_size=1, max_size=5),
       rounds=st.integers(min_value=0, max_value=4))
def test_kmeans_matches_brute_force(spark, pts, start, rounds):
    got = km.summarize(frame(spark, pts), start, rounds)
    assert got == brute_summary(pts, start, rounds)
    assert sum(r[1] for r in got) == len(pts)


@SETTINGS
@given(pts=st.lists(point, min_size=2, max_size=40), start=st.lists(point, min_size=2, max_size=4))
def test_fit_does_not_depend_on_partitioning(spark, pts, start):
    assert km.summarize(frame(spark, pts, 1), start, 3) == km.summarize(frame(spark, pts, 7), start, 3)
