-- Weekly cluster shares of the pooled control sample.
WITH pts AS (SELECT sample, export_file, line_no, loaded_at, ly6c, cd11b, sca1, acquired_at FROM readings
             WHERE sample = 'QC-POOL-0001' AND fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000 AND ly6c IS NOT NULL AND cd11b IS NOT NULL AND sca1 IS NOT NULL),
lab AS (SELECT * EXCLUDE (rn, d2) FROM (
  SELECT p.*, c.cluster_id, (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1) AS d2,
         row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.cluster_id) AS rn
  FROM (SELECT row_number() OVER () AS pid, * FROM (SELECT * FROM pts)) p
  CROSS JOIN (SELECT cluster_id, ly6c, cd11b, sca1 FROM centroid_sets WHERE set_id = 'unit4') c
) WHERE rn = 1)
SELECT week_start, cluster_id, n_points, n_points / sum(n_points) OVER (PARTITION BY week_start) AS share
FROM (SELECT CAST(date_trunc('week', CAST(timezone('UTC', acquired_at) AS TIMESTAMP)) AS DATE) AS week_start,
             CAST(cluster_id AS INTEGER) AS cluster_id, CAST(count(*) AS BIGINT) AS n_points
      FROM lab GROUP BY ALL)
