"""The streaming jobs: equal to the batch jobs, exact about late rows, and able to resume."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatecraft.plans import  ranking
from gatecraft.plans.sql import reference_sql
from gatecraft.sources import tables
from gatecraft.streaming import replay, tracking
from gatecraft.streaming.loads import deliver, read_loads
from tests.compare import duck, rows_of, same_multiset

# Late rows by the newest acquisition of all strictly earlier loads.
LATE = """
with loads as (select loaded_at, max(acquired_at) newest from readings group by 1),
marks as (select loaded_at, max(newest) over (order by loaded_at rows between unbounded preceding and 1 preceding)
          - interval 2 hours as mark from loads)
select r.*, coalesce(r.acquired_at < mark, false) as late from readings r join marks using (loaded_at)
"""


def _same(got, want):
    ok, why = same_multiset(rows_of(got), rows_of(want))
    assert ok, why


def test_late_row_report_has_every_load(spark, sf001):
    report = replay.stream_late_row_report(spark, sf001).collect()
    _same(report, duck(sf001).execute(reference_sql()["stream_late_row_report"]).fetchall())
    assert all((r.n_late == 0) == (r.needed_hours <= 2) for r in report)
    assert sum(r.n_late for r in report) == duck(sf001).execute(f"select count(*) from ({LATE}) where late").fetchone()[0]


def test_tracked_centres_do_not_depend_on_loads_or_stops(spark, sf0001):
    con = duck(sf0001)
    rows = con.execute("""select cast(loaded_at as date), ly6c, cd11b, sca1 from readings
        where fsc_a between 0 and 150000 and ssc_a between 0 and 150000
        and isfinite(ly6c) and isfinite(cd11b) and isfinite(sca1)""").fetchall()
    centres = np.array(con.execute("select ly6c, cd11b, sca1 from centroid_sets where set_id = 'unit4' order by cluster_id").fetchall())
    weights, expected = np.zeros(len(centres)), []
    for day in sorted({r[0] for r in rows}):
        points = np.array([r[1:] for r in rows if r[0] == day])
        own = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        for i in range(len(centres)):
            n, kept = int((own == i).sum()), 0.9 * weights[i]
            if n:
                centres[i] = (kept * centres[i] + points[own == i].sum(0)) / (kept + n)
            weights[i] = kept + n
            expected.append((day, i + 1, n, weights[i], *centres[i]))
    _same(replay.stream_track_centres(spark, sf0001).collect(), expected)
    readings, run = tables.readings(spark, sf0001), tempfile.mkdtemp(prefix="gatecraft-restart-")
    start = replay._saved_centres(spark, sf0001, "unit4")
    half = readings.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    for part in (F.col("loaded_at") <= half, F.col("loaded_at") > half):
        deliver(readings.where(part), F.unix_micros("loaded_at"), f"{run}/loads")
        tracking.stream_track_centres(read_loads(spark, f"{run}/loads", readings.schema, 5), start, f"{run}/out",
                                      f"{run}/progress").awaitTermination()
    _same(tracking.tracked_centres(spark, f"{run}/out").collect(), expected)


def test_many_loads_share_files_in_their_order(spark, out_dir):
    loads = os.path.join(out_dir, "loads")
    for first in (0, 700):
        deliver(spark.range(first, first + 700).selectExpr("id % 350 + id div 700 * 1000 as load_no", "id"),
                F.col("load_no"), loads)
    times = {f: os.stat(os.path.join(loads, f)).st_mtime_ns for f in os.listdir(loads) if f.startswith("part-")}
    assert len(times) <= 16
    delivered = [{r[0] for r in spark.read.parquet(os.path.join(loads, f)).select("load_no").collect()}
                 for f in sorted(times, key=times.get)]
    assert sum(map(len, delivered)) == 700
    assert all(max(a) < min(b) for a, b in zip(delivered, delivered[1:]))


def _epochs(folder):
    return [f for f in os.listdir(folder) if "=" in f]


def test_sums_of_a_day_take_one_task(spark, out_dir, sf0001):
    readings = tables.readings(spark, sf0001)
    deliver(readings, F.unix_micros("loaded_at"), f"{out_dir}/loads", files=1)
    query = tracking.stream_track_centres(
        read_loads(spark, f"{out_dir}/loads", readings.schema), replay._saved_centres(spark, sf0001, "unit4"),
        f"{out_dir}/out", f"{out_dir}/progress")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = {i for job in tracker.getJobIdsForGroup(str(query.runId)) for i in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    # Writing the centres takes as many tasks as there are cores.
    assert len(tasks) > 50
    assert sorted(tasks)[len(tasks) * 9 // 10] == 1
