-- Trim each cluster of the unit4 summary to floor(0.9 x size) nearest points,
-- then refit from unit4 for 10 rounds.
WITH pts AS MATERIALIZED (SELECT row_number() OVER () AS pid, * FROM (SELECT sample, export_file, line_no, loaded_at, ly6c, cd11b, sca1
FROM readings
WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000 AND ly6c IS NOT NULL AND cd11b IS NOT NULL AND sca1 IS NOT NULL)),
c0 AS MATERIALIZED (SELECT row_number() OVER (ORDER BY cluster_id) AS pos, ly6c, cd11b, sca1 FROM centroid_sets WHERE set_id = 'unit4'),
a1 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN c0 c) WHERE rn = 1),
c1 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM a1 GROUP BY pos)),
a2 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN c1 c) WHERE rn = 1),
c2 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM a2 GROUP BY pos)),
a3 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN c2 c) WHERE rn = 1),
c3 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM a3 GROUP BY pos)),
a4 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN c3 c) WHERE rn = 1),
c4 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM a4 GROUP BY pos)),
a5 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN c4 c) WHERE rn = 1),
c5 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM a5 GROUP BY pos)),
a6 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN c5 c) WHERE rn = 1),
c6 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM a6 GROUP BY pos)),
a7 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN c6 c) WHERE rn = 1),
c7 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM a7 GROUP BY pos)),
a8 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN c7 c) WHERE rn = 1),
c8 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM a8 GROUP BY pos)),
a9 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN c8 c) WHERE rn = 1),
c9 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM a9 GROUP BY pos)),
a10 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN c9 c) WHERE rn = 1),
c10 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM a10 GROUP BY pos)),
fin AS MATERIALIZED (
  SELECT pid, pos FROM (
    SELECT p.pid, c.pos, row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN c10 c) WHERE rn = 1),
summary AS MATERIALIZED (
  SELECT CAST(c.pos AS INTEGER) AS cluster_id, CAST(count(*) AS BIGINT) AS size, c.ly6c, c.cd11b, c.sca1
  FROM fin f JOIN c10 c ON f.pos = c.pos
  GROUP BY c.pos, c.ly6c, c.cd11b, c.sca1),
scored AS MATERIALIZED (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.*, s.cluster_id, sqrt((p.ly6c - s.ly6c) * (p.ly6c - s.ly6c) + (p.cd11b - s.cd11b) * (p.cd11b - s.cd11b) + (p.sca1 - s.sca1) * (p.sca1 - s.sca1)) AS distance, s.size AS stored_size,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - s.ly6c) * (p.ly6c - s.ly6c) + (p.cd11b - s.cd11b) * (p.cd11b - s.cd11b) + (p.sca1 - s.sca1) * (p.sca1 - s.sca1), s.cluster_id) AS rn
    FROM pts p CROSS JOIN summary s) WHERE rn = 1),
ranked AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY cluster_id
           ORDER BY distance, ly6c, cd11b, sca1, export_file, line_no, loaded_at) AS rk,
         floor(CAST(stored_size AS DOUBLE) * CAST(0.9 AS DOUBLE)) AS quota
  FROM scored),
kept AS MATERIALIZED (SELECT row_number() OVER () AS pid2, * EXCLUDE (pid) FROM ranked WHERE rk <= quota),
kpts AS MATERIALIZED (SELECT pid2 AS pid, ly6c, cd11b, sca1, cluster_id AS saved_cluster_id FROM kept),
r_c0 AS MATERIALIZED (SELECT row_number() OVER (ORDER BY cluster_id) AS pos, ly6c, cd11b, sca1 FROM centroid_sets WHERE set_id = 'unit4'),
r_a1 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM kpts p CROSS JOIN r_c0 c) WHERE rn = 1),
r_c1 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM r_a1 GROUP BY pos)),
r_a2 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM kpts p CROSS JOIN r_c1 c) WHERE rn = 1),
r_c2 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM r_a2 GROUP BY pos)),
r_a3 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM kpts p CROSS JOIN r_c2 c) WHERE rn = 1),
r_c3 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM r_a3 GROUP BY pos)),
r_a4 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM kpts p CROSS JOIN r_c3 c) WHERE rn = 1),
r_c4 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM r_a4 GROUP BY pos)),
r_a5 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM kpts p CROSS JOIN r_c4 c) WHERE rn = 1),
r_c5 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM r_a5 GROUP BY pos)),
r_a6 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM kpts p CROSS JOIN r_c5 c) WHERE rn = 1),
r_c6 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM r_a6 GROUP BY pos)),
r_a7 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM kpts p CROSS JOIN r_c6 c) WHERE rn = 1),
r_c7 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM r_a7 GROUP BY pos)),
r_a8 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM kpts p CROSS JOIN r_c7 c) WHERE rn = 1),
r_c8 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM r_a8 GROUP BY pos)),
r_a9 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM kpts p CROSS JOIN r_c8 c) WHERE rn = 1),
r_c9 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM r_a9 GROUP BY pos)),
r_a10 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM kpts p CROSS JOIN r_c9 c) WHERE rn = 1),
r_c10 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM r_a10 GROUP BY pos)),
r_fin AS MATERIALIZED (
  SELECT pid, pos FROM (
    SELECT p.pid, c.pos, row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM kpts p CROSS JOIN r_c10 c) WHERE rn = 1),
r_summary AS MATERIALIZED (
  SELECT CAST(c.pos AS INTEGER) AS cluster_id, CAST(count(*) AS BIGINT) AS size, c.ly6c, c.cd11b, c.sca1
  FROM r_fin f JOIN r_c10 c ON f.pos = c.pos
  GROUP BY c.pos, c.ly6c, c.cd11b, c.sca1)
SELECT * FROM r_summary ORDER BY cluster_id
