"""A quality score made of simple rules over text statistics.

Small decision trees are grown on labelled documents. Every path from a root
is a rule, such as "few symbols and many different words". A logistic model
with a lasso penalty keeps the few rules that matter and weighs them. The result
is a plain Spark expression, so scoring needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecraft.llm.common import let, whole_text, words
from gatecraft.llm.host_rules import measures

# Labelled documents used for training, chosen by a hash of their key.
TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, is above, limit), with its weight."""

    tests: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        out = F.lit(True)
        for name, above, limit in self.tests:
            out = out & ((F.col(name) > limit) if above else (F.col(name) <= limit))
        return out


def statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc`` (the row as it came) and the statistics of its whole text; all are 0 without words."""
    measured = docs.select(
        F.struct("*").alias("doc"), *(c.alias(n) for n, c in measures(F.col(text)).items()),
        let(words(F.col(text)), lambda w: F.size(F.array_distinct(w))).alias("distinct"),
        F.char_length(F.regexp_replace(whole_text(F.col(text)), r"[^!?]+", "")).alias("n_calls"),
    ).select("*", "counts.*", "line_counts.*")

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    return measured.select(
        "doc", F.col("n_words").cast("double").alias("length"),
        share("word_chars", "n_words").alias("word_length"),
        share("n_symbols", "n_words").alias("symbols"), share("n_capitals", "word_chars").alias("capitals"),
        share("n_calls", "n_words").alias("calls"), share("distinct", "n_words").alias("variety"),
        share("n_repeat_words", "n_words").alias("repeats"), share("n_dup_lines", "n_lines").alias("copied_lines"),
        share("n_words", "n_lines").alias("line_length"))


def tree_rules(x: np.ndarray, y: np.ndarray, names: list[str], trees: int = 24, depth: int = 3,
               seed: int = 0) -> list[Rule]:
    """The distinct root paths of small trees, each grown on a random half of the rows and statistics."""
    rng = np.random.default_rng(seed)
    limits = [np.unique(np.quantile(c, np.linspace(0.02, 0.98, 33))) for c in x.T]
    found: dict[tuple, None] = {}

    def grow(rows: np.ndarray, path: tuple, columns: np.ndarray) -> None:
        if path:
            found[tuple(sorted(path))] = None
        mean = y[rows].mean()
        if len(path) == depth or len(rows) < 20 or mean in (0, 1):
            return
        best = (1e-9, None)
        for c in columns:
            above = x[rows, c][:, None] > limits[c]
            n = above.sum(0)
            hits = (above * y[rows][:, None]).sum(0)
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.nan_to_num(len(rows) * (hits / n - mean) ** 2 * n / (len(rows) - n), posinf=0)
            gain[(n < 5) | (n > len(rows) - 5)] = 0
            if gain.max(initial=0) > best[0]:
                best = (gain.max(), (c, limits[c][gain.argmax()]))
        if best[1] is None:
            return
        c, limit = best[1]
        side = x[rows, c] > limit
        for above in (True, False):
            grow(rows[side == above], (*path, (names[c], above, float(limit))), columns)

    for _ in range(trees):
        grow(rng.choice(len(y), max(1, len(y) // 2), replace=False), (),
             rng.choice(len(names), (len(names) + 1) // 2, replace=False))
    return [Rule(tests) for tests in found]


def lasso_logistic(z: np.ndarray, y: np.ndarray, penalty: float = 0.002,
                   steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model with an L1 penalty, by accelerated proximal steps."""
    n, k = z.shape
    step = 4 / (np.linalg.norm(z, 2) ** 2 / n + 1)
    w, b = np.zeros(k), float(np.log((y.mean() * n + 1) / ((1 - y.mean()) * n + 1)))
    ahead, ahead_b, t = w, b, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(z @ ahead + ahead_b))) - y
        new = ahead - step * (z.T @ error) / n
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        new_b = ahead_b - step * error.mean()
        t, old = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, ahead_b = new + (old - 1) / t * (new - w), new_b + (old - 1) / t * (new_b - b)
        w, b = new, new_b
    return w, b


def train(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id",
          rows: int = TRAINING_ROWS) -> tuple[list[Rule], float]:
    """Rules and intercept from documents with a 0/1 ``label``.

    At most ``rows`` documents are used, those with the smallest key hashes. Rows
    without a label are left out. Without any labels the score is 0.5.
    """
    sample = labelled.where(F.col(label).isNotNull()).orderBy(F.xxhash64(key), F.xxhash64(text)).limit(rows)
    table = statistics(sample, text).withColumn("y", F.col("doc")[label].cast("double")).drop("doc").toPandas()
    y = table.pop("y").to_numpy()
    if not len(y):
        return [], 0.0
    x = table.to_numpy(float)
    rules = tree_rules(x, y, list(table.columns))
    at = {name: i for i, name in enumerate(table.columns)}
    z = np.ones((len(y), len(rules)))
    for i, rule in enumerate(rules):
        for name, above, limit in rule.tests:
            z[:, i] *= (x[:, at[name]] > limit) == above
    weights, start = lasso_logistic(z, y)
    return [Rule(r.tests, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-6], float(start)


def score(docs: DataFrame, rules: list[Rule], start: float, text: str = "text") -> DataFrame:
    """``doc`` (the row as it came) and ``score``, the probability of label 1."""
    total = F.aggregate(
        F.array(F.lit(start), *(F.when(r.column(), r.weight).otherwise(0.0) for r in rules)),
        F.lit(0.0), lambda a, x: a + x)
    return statistics(docs, text).select("doc", (1 / (1 + F.exp(-total))).alias("score"))
