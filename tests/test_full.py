"""The one-job analysis equals the three jobs run separately."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gatecraft.plans import clusters, full, ranking, trim
from gatecraft.sources import sinks


def _parse(lines, kinds):
    out = []
    for line in lines:
        fields = line.split("\t")
        out.append(tuple(k(v) for k, v in zip(kinds, fields)))
    return out


def test_full_analysis_equals_separate_jobs(spark, sf0001, out_dir):
    rows = full.full_analysis(spark, sf0001, output=out_dir).collect()
    by_output = {}
    for r in rows:
        by_output.setdefault(r.output, []).append((r.line_no, r.line))
    for name, lines in by_output.items():
        assert [n for n, _ in sorted(lines)] == list(range(1, len(lines) + 1)), name
    ranked = [line for _, line in sorted(by_output["ranking"])]
    assert _parse(ranked, (str, int)) == [tuple(r) for r in ranking.researcher_ranking(spark, sf0001).collect()]
    kinds = (int, int, float, float, float)
    summary = [line for _, line in sorted(by_output["clusters"])]
    assert _parse(summary, kinds) == [tuple(r) for r in clusters.cluster_summary(spark, sf0001).orderBy("cluster_id").collect()]
    trimmed = [line for _, line in sorted(by_output.get("trimmed", []))]
    assert _parse(trimmed, kinds) == [tuple(r) for r in trim.trim_and_recluster(spark, sf0001).orderBy("cluster_id").collect()]
    # A rerun replaces the outputs instead of adding to them.
    again = full.full_analysis(spark, sf0001, output=out_dir).count()
    assert again == len(rows)


def test_line_numbers_run_across_part_files(spark, out_dir):
    df = spark.range(1, 101).select(F.col("id").cast("string").alias("value"))
    path = os.path.join(out_dir, "parts")
    df.repartitionByRange(3, F.col("value").cast("int")).sortWithinPartitions(
        F.col("value").cast("int")).write.text(path)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 3
    lines = full.numbered_lines(spark, path).collect()
    assert sorted((r.line_no, int(r.line)) for r in lines) == [(i, i) for i in range(1, 101)]
