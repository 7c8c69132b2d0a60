"""Stored counts: repeated loads, late loads and merges that stopped half way."""

from __future__ import annotations

import datetime as dt
import os

import pytest

READINGS = """
    select * from values
      ('a', 1L, 1L, timestamp'2026-01-01'), ('a', 200000L, 1L, timestamp'2026-01-02'),
      ('b', 5L, 5L, timestamp'2026-01-02'), (null, 5L, null, timestamp'2026-01-03'),
      ('a', 7L, 7L, timestamp'2026-01-03')
    as t(sample, fsc_a, ssc_a, loaded_at)"""


def _rows(df):
    return sorted(((r.sample or "", r.n_rows, r.n_valid, r.last_loaded_at.day) for r in df.collect()))


def test_group_centres_are_broadcast_when_small(spark):
    """A small centre table must not make the points shuffle."""
    from gatecraft.operators import grouped_kmeans as gk

    points = spark.range(1000).selectExpr("id % 3 as g", "double(id) as ly6c", "0D as cd11b", "0D as sca1")
    centres = gk.grouped_kmeans(points, "g", [(0.0, 0.0, 0.0), (900.0, 0.0, 0.0)], rounds=2)
    plan = gk._nearest(points, centres, "g", gk.FEATURES)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
