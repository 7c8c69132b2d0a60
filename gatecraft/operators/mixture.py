"""A mixture of normal distributions, fitted by expectation–maximisation.

The components are literals of each round's plan. A round gives every point its
memberships and sums them up in one aggregation, so a few numbers for each
component reach the driver, however many points there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecraft.functions.nearest import FEATURES

# Added to every variance, so that no component shrinks to a point.
LEAST_VARIANCE = 1e-6


@dataclass
class Component:
    weight: float
    mean: np.ndarray
    covariance: np.ndarray


def _log_density(offsets: Sequence[Column], c: Component) -> Column:
    """Logarithm of weight times density, less a term that all components share."""
    inverse = np.linalg.inv(c.covariance)
    terms = [F.lit(float(inverse[i, j] * (1 if i == j else 2))) * offsets[i] * offsets[j]
             for i, j in combinations_with_replacement(range(len(offsets)), 2)]
    start = math.log(c.weight) - np.linalg.slogdet(c.covariance)[1] / 2
    return F.lit(float(start)) - reduce(add, terms) / 2


def improve(points: DataFrame, components: Sequence[Component], features: Sequence[str] = FEATURES) -> list[Component]:
    """One round. Components whose memberships add up to less than 1 are dropped."""
    pairs = list(combinations_with_replacement(range(len(features)), 2))
    # Offsets from the old mean keep the sums small, and so exact.
    offsets = [[F.col(f) - F.lit(float(m)) for f, m in zip(features, c.mean)] for c in components]
    logs = points.select(*features, *(_log_density(o, c).alias(f"l{k}") for k, (o, c) in enumerate(zip(offsets, components))))
    names = [f"l{k}" for k in range(len(components))]
    top = logs.withColumn("top", F.greatest(*names) if len(names) > 1 else F.col(names[0]))
    parts = top.select(*features, *(F.exp(F.col(n) - F.col("top")).alias(n) for n in names))
    shares = parts.withColumn("all", reduce(add, map(F.col, names))).select(
        *features, *((F.col(n) / F.col("all")).alias(n) for n in names))
    sums = shares.agg(*(F.sum(value).alias(f"{k}_{name}") for k, o in enumerate(offsets) for name, value in (
        ("n", F.col(f"l{k}")), *((f"x{i}", F.col(f"l{k}") * o[i]) for i in range(len(features))),
        *((f"x{i}{j}", F.col(f"l{k}") * o[i] * o[j]) for i, j in pairs)))).first()
    kept = []
    for k, c in enumerate(components):
        total = sums[f"{k}_n"] or 0.0
        if total < 1:
            continue
        shift = np.array([sums[f"{k}_x{i}"] for i in range(len(features))]) / total
        covariance = np.zeros((len(features),) * 2)
        for i, j in pairs:
            covariance[i, j] = covariance[j, i] = sums[f"{k}_x{i}{j}"] / total - shift[i] * shift[j]
        kept.append(Component(total, c.mean + shift, covariance + LEAST_VARIANCE * np.eye(len(features))))
    whole = sum(c.weight for c in kept)
    return [Component(c.weight / whole, c.mean, c.covariance) for c in kept]


def fit_mixture(points: DataFrame, means: Sequence[Sequence[float]], rounds: int = 10, variance: float = 0.04,
                features: Sequence[str] = FEATURES) -> list[Component]:
    """Components after ``rounds`` rounds from equal weights, the given means and round clouds."""
    components = [Component(1 / len(means), np.array(m, float), variance * np.eye(len(features))) for m in means]
    for _ in range(rounds):
        if not components:
            break
        components = improve(points, components, features)
    return components
