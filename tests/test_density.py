"""Isolated points against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from gatecraft.operators import density, plotdata

SCHEMA = "export_file string, line_no bigint, sample string, ly6c double, cd11b double, sca1 double"


def brute(points: list[tuple], radius: float, neighbours: int) -> dict[int, int]:
    found = {}
    for p in points:
        n = sum(sum((a - b) ** 2 for a, b in zip(p[3:], o[3:])) <= radius ** 2 for o in points) - 1
        if n < neighbours:
            found[p[1]] = n
    return found


@pytest.mark.parametrize("radius, neighbours, max_sent_rows", [(0.0625, 5, 500_000), (0.1, 1, 0), (0.25, 20, 0)])
def test_isolated_points_equal_all_pairs(spark, tmp_path, radius, neighbours, max_sent_rows):
    draw, points = random.Random(4), []
    # Made-up points: a cloud, a grid on cell edges with distances of exactly the radius, and strays beside a dense spot.
    points += [[draw.gauss(0, 0.15) for _ in range(3)] for _ in range(500)]
    points += [[2 + radius * i, 2 + radius * j, -2.0] for i in range(6) for j in range(6)]
    points += [[-3.0, -3.0, -3.0]] * 800 + [[-3.0 + radius * x, -3.0, -3.0] for x in (-1, 1, 1.0001, 1.5, 2.1)]
    points += [[1e6, -1e6, 0.0], [1e6, -1e6, radius]]
    rows = [("f", i, "s", *map(float, p)) for i, p in enumerate(points)]
    density.write_isolated_points(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "out"), radius, neighbours,
                                  max_sent_rows=max_sent_rows)
    found = spark.read.parquet(str(tmp_path / "out")).collect()
    assert {r.line_no: r.n_neighbours for r in found} == brute(rows, radius, neighbours)
    assert all(tuple(r)[:6] == rows[r.line_no] for r in found)


def test_no_points(spark, tmp_path):
    density.write_isolated_points(spark.createDataFrame([], SCHEMA), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 0


def test_rows_are_numbered_in_file_order(spark):
    # Made-up lines: repeated rows, files of one to 40 lines and numbers stored out of order.
    rows = [(f"f{i % 23:02}", i * 37 % 41, "a") for i in range(600)]
    made = spark.createDataFrame(rows, "file string, line bigint, loaded string").repartition(7)
    found = plotdata.number_by_file(made, "file", ["line", "loaded"]).select("position", "file", "line", "loaded").collect()
    assert sorted(tuple(r) for r in found) == [(i, *r) for i, r in enumerate(sorted(rows), 1)]
    assert plotdata.number_by_file(made.limit(0), "file", ["line"]).count() == 0


def test_copies_are_drawn_one_by_one(spark):
    made = spark.range(400).selectExpr("id div 100 as key")
    kept = plotdata.bernoulli_sample(made, ["key"], 0.5, seed=1).groupBy("key").count().collect()
    assert len(kept) == 4 and all(25 < r["count"] < 75 for r in kept)
    again = plotdata.bernoulli_sample(made.repartition(3), ["key"], 0.5, seed=1).groupBy("key").count().collect()
    assert sorted(kept) == sorted(again)
