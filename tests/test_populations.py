"""Phenotypes, comparisons of kinds and mixtures against plain versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from gatecraft.operators import contrast, mixture
from tests.compare import rows_of, same_multiset

SHEET = """select * from sample_sheet qualify row_number() over (partition by sample order by listed_at desc,
           sheet_file desc, researchers nulls first, {0} nulls first) = 1"""


def same(found, expected):
    ok, why = same_multiset(rows_of(found, 8), rows_of(expected, 8))
    assert ok and expected, why


def plain_comparison(values: dict) -> list[tuple]:
    """``values``: item -> group -> list of values."""
    out = []
    for item, groups in values.items():
        for a, b in combinations(sorted(groups), 2):
            x, y = np.array(groups[a]), np.array(groups[b])
            wins = (x[:, None] > y).sum() + (x[:, None] == y).sum() / 2
            n, ties = len(x) + len(y), Counter([*x, *y]).values()
            spread = len(x) * len(y) / 12 * (n + 1 - sum(t ** 3 - t for t in ties) / (n * (n - 1)))
            z = None if len(ties) == 1 else (wins - len(x) * len(y) / 2) / spread ** 0.5
            out.append((a, b, item, len(x), len(y), wins / len(x) / len(y), z))
    return out


def test_compared_groups(spark):
    # Made-up values: equal ones, a group of one and an item on which all agree.
    rows = [(g, i, float(v * i % 5)) for i in (0, 1, 2) for g, n in (("x", 7), ("y", 4), ("z", 1)) for v in range(n)]
    values = defaultdict(lambda: defaultdict(list))
    for group, item, value in rows:
        values[item][group].append(value)
    made = spark.createDataFrame(rows, "kind string, item int, value double")
    same(contrast.compare_groups(made, "kind", "item", "value").collect(), plain_comparison(values))
    assert contrast.compare_groups(made.where("kind = 'x'"), "kind", "item", "value").count() == 0
    assert contrast.compare_groups(made.limit(0), "kind", "item", "value").count() == 0


def plain_mixture(points, means, rounds):
    weights, covariances = np.full(len(means), 1 / len(means)), [0.04 * np.eye(3) for _ in means]
    for _ in range(rounds):
        logs = np.stack([math.log(w) - np.linalg.slogdet(c)[1] / 2 - np.einsum(
            "ni,ij,nj->n", points - m, np.linalg.inv(c), points - m) / 2 for w, m, c in zip(weights, means, covariances)], 1)
        shares = np.exp(logs - logs.max(1, keepdims=True))
        shares /= shares.sum(1, keepdims=True)
        shares = shares[:, shares.sum(0) >= 1]
        totals = shares.sum(0)
        means = [s @ points / t for s, t in zip(shares.T, totals)]
        covariances = [(s[:, None] * (points - m)).T @ (points - m) / t + 1e-6 * np.eye(3)
                       for s, m, t in zip(shares.T, means, totals)]
        weights = totals / totals.sum()
    return weights, means, covariances


def test_far_components_are_dropped(spark):
    made = spark.createDataFrame([(0.0, 0.1 * i, 1e4 * (i > 8)) for i in range(10)], "ly6c double, cd11b double, sca1 double")
    for points, weights in ((made, [0.9, 0.1]), (made.where("sca1 = 0"), [1.0])):
        left = mixture.fit_mixture(points, [(0, 0, 0), (500, 500, 500)], rounds=1)
        assert [c.weight for c in left] == pytest.approx(weights)
    assert mixture.fit_mixture(made.limit(0), [(0, 0, 0)], rounds=2) == []
