-- Points less the weekly shift of the pooled control sample.
WITH points AS (
  SELECT *, CAST(date_trunc('week', acquired_at) AS DATE) AS week_start FROM readings
  WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000
    AND isfinite(ly6c) AND isfinite(cd11b) AND isfinite(sca1)
), control AS (
  SELECT * FROM points WHERE sample = 'QC-POOL-0001'
), whole AS (
  SELECT avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1 FROM control
), shifts AS (
  SELECT week_start, avg(c.ly6c) - any_value(w.ly6c) AS x, avg(c.cd11b) - any_value(w.cd11b) AS y, avg(c.sca1) - any_value(w.sca1) AS z
  FROM control c, whole w GROUP BY week_start
)
SELECT sample, export_file, line_no, loaded_at, week_start, ly6c - coalesce(x, 0) AS ly6c, cd11b - coalesce(y, 0) AS cd11b,
       sca1 - coalesce(z, 0) AS sca1
FROM points LEFT JOIN shifts USING (week_start)
