-- Fit from every saved start set (10 rounds) and compare k with the total squared error.
WITH pts AS MATERIALIZED (SELECT row_number() OVER () AS pid, * FROM (SELECT sample, export_file, line_no, loaded_at, ly6c, cd11b, sca1
FROM readings
WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000 AND ly6c IS NOT NULL AND cd11b IS NOT NULL AND sca1 IS NOT NULL)),
e0_c0 AS MATERIALIZED (SELECT row_number() OVER (ORDER BY cluster_id) AS pos, ly6c, cd11b, sca1 FROM centroid_sets WHERE set_id = 'far1'),
e0_a1 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e0_c0 c) WHERE rn = 1),
e0_c1 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e0_a1 GROUP BY pos)),
e0_a2 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e0_c1 c) WHERE rn = 1),
e0_c2 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e0_a2 GROUP BY pos)),
e0_a3 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e0_c2 c) WHERE rn = 1),
e0_c3 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e0_a3 GROUP BY pos)),
e0_a4 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e0_c3 c) WHERE rn = 1),
e0_c4 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e0_a4 GROUP BY pos)),
e0_a5 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e0_c4 c) WHERE rn = 1),
e0_c5 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e0_a5 GROUP BY pos)),
e0_a6 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e0_c5 c) WHERE rn = 1),
e0_c6 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e0_a6 GROUP BY pos)),
e0_a7 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e0_c6 c) WHERE rn = 1),
e0_c7 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e0_a7 GROUP BY pos)),
e0_a8 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e0_c7 c) WHERE rn = 1),
e0_c8 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e0_a8 GROUP BY pos)),
e0_a9 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e0_c8 c) WHERE rn = 1),
e0_c9 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e0_a9 GROUP BY pos)),
e0_a10 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e0_c9 c) WHERE rn = 1),
e0_c10 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e0_a10 GROUP BY pos)),
e0_fin AS MATERIALIZED (
  SELECT pid, pos FROM (
    SELECT p.pid, c.pos, row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e0_c10 c) WHERE rn = 1),
e0_summary AS MATERIALIZED (
  SELECT CAST(c.pos AS INTEGER) AS cluster_id, CAST(count(*) AS BIGINT) AS size, c.ly6c, c.cd11b, c.sca1
  FROM e0_fin f JOIN e0_c10 c ON f.pos = c.pos
  GROUP BY c.pos, c.ly6c, c.cd11b, c.sca1),
e0_cost AS MATERIALIZED (
  SELECT count(DISTINCT pos) AS k_final, coalesce(sum(d2), 0) AS sse FROM (
    SELECT c.pos, (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1) AS d2,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e0_c10 c) WHERE rn = 1),
e1_c0 AS MATERIALIZED (SELECT row_number() OVER (ORDER BY cluster_id) AS pos, ly6c, cd11b, sca1 FROM centroid_sets WHERE set_id = 'gap3'),
e1_a1 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e1_c0 c) WHERE rn = 1),
e1_c1 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e1_a1 GROUP BY pos)),
e1_a2 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e1_c1 c) WHERE rn = 1),
e1_c2 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e1_a2 GROUP BY pos)),
e1_a3 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e1_c2 c) WHERE rn = 1),
e1_c3 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e1_a3 GROUP BY pos)),
e1_a4 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e1_c3 c) WHERE rn = 1),
e1_c4 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e1_a4 GROUP BY pos)),
e1_a5 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e1_c4 c) WHERE rn = 1),
e1_c5 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e1_a5 GROUP BY pos)),
e1_a6 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e1_c5 c) WHERE rn = 1),
e1_c6 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e1_a6 GROUP BY pos)),
e1_a7 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e1_c6 c) WHERE rn = 1),
e1_c7 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e1_a7 GROUP BY pos)),
e1_a8 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e1_c7 c) WHERE rn = 1),
e1_c8 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e1_a8 GROUP BY pos)),
e1_a9 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e1_c8 c) WHERE rn = 1),
e1_c9 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e1_a9 GROUP BY pos)),
e1_a10 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e1_c9 c) WHERE rn = 1),
e1_c10 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e1_a10 GROUP BY pos)),
e1_fin AS MATERIALIZED (
  SELECT pid, pos FROM (
    SELECT p.pid, c.pos, row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e1_c10 c) WHERE rn = 1),
e1_summary AS MATERIALIZED (
  SELECT CAST(c.pos AS INTEGER) AS cluster_id, CAST(count(*) AS BIGINT) AS size, c.ly6c, c.cd11b, c.sca1
  FROM e1_fin f JOIN e1_c10 c ON f.pos = c.pos
  GROUP BY c.pos, c.ly6c, c.cd11b, c.sca1),
e1_cost AS MATERIALIZED (
  SELECT count(DISTINCT pos) AS k_final, coalesce(sum(d2), 0) AS sse FROM (
    SELECT c.pos, (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1) AS d2,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e1_c10 c) WHERE rn = 1),
e2_c0 AS MATERIALIZED (SELECT row_number() OVER (ORDER BY cluster_id) AS pos, ly6c, cd11b, sca1 FROM centroid_sets WHERE set_id = 'saved_big'),
e2_a1 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e2_c0 c) WHERE rn = 1),
e2_c1 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e2_a1 GROUP BY pos)),
e2_a2 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e2_c1 c) WHERE rn = 1),
e2_c2 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e2_a2 GROUP BY pos)),
e2_a3 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e2_c2 c) WHERE rn = 1),
e2_c3 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e2_a3 GROUP BY pos)),
e2_a4 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e2_c3 c) WHERE rn = 1),
e2_c4 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e2_a4 GROUP BY pos)),
e2_a5 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e2_c4 c) WHERE rn = 1),
e2_c5 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e2_a5 GROUP BY pos)),
e2_a6 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e2_c5 c) WHERE rn = 1),
e2_c6 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e2_a6 GROUP BY pos)),
e2_a7 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e2_c6 c) WHERE rn = 1),
e2_c7 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e2_a7 GROUP BY pos)),
e2_a8 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e2_c7 c) WHERE rn = 1),
e2_c8 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e2_a8 GROUP BY pos)),
e2_a9 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e2_c8 c) WHERE rn = 1),
e2_c9 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e2_a9 GROUP BY pos)),
e2_a10 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e2_c9 c) WHERE rn = 1),
e2_c10 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e2_a10 GROUP BY pos)),
e2_fin AS MATERIALIZED (
  SELECT pid, pos FROM (
    SELECT p.pid, c.pos, row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e2_c10 c) WHERE rn = 1),
e2_summary AS MATERIALIZED (
  SELECT CAST(c.pos AS INTEGER) AS cluster_id, CAST(count(*) AS BIGINT) AS size, c.ly6c, c.cd11b, c.sca1
  FROM e2_fin f JOIN e2_c10 c ON f.pos = c.pos
  GROUP BY c.pos, c.ly6c, c.cd11b, c.sca1),
e2_cost AS MATERIALIZED (
  SELECT count(DISTINCT pos) AS k_final, coalesce(sum(d2), 0) AS sse FROM (
    SELECT c.pos, (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1) AS d2,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e2_c10 c) WHERE rn = 1),
e3_c0 AS MATERIALIZED (SELECT row_number() OVER (ORDER BY cluster_id) AS pos, ly6c, cd11b, sca1 FROM centroid_sets WHERE set_id = 'single'),
e3_a1 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e3_c0 c) WHERE rn = 1),
e3_c1 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e3_a1 GROUP BY pos)),
e3_a2 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e3_c1 c) WHERE rn = 1),
e3_c2 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e3_a2 GROUP BY pos)),
e3_a3 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e3_c2 c) WHERE rn = 1),
e3_c3 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e3_a3 GROUP BY pos)),
e3_a4 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e3_c3 c) WHERE rn = 1),
e3_c4 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e3_a4 GROUP BY pos)),
e3_a5 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e3_c4 c) WHERE rn = 1),
e3_c5 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e3_a5 GROUP BY pos)),
e3_a6 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e3_c5 c) WHERE rn = 1),
e3_c6 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e3_a6 GROUP BY pos)),
e3_a7 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e3_c6 c) WHERE rn = 1),
e3_c7 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e3_a7 GROUP BY pos)),
e3_a8 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e3_c7 c) WHERE rn = 1),
e3_c8 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e3_a8 GROUP BY pos)),
e3_a9 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e3_c8 c) WHERE rn = 1),
e3_c9 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e3_a9 GROUP BY pos)),
e3_a10 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e3_c9 c) WHERE rn = 1),
e3_c10 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e3_a10 GROUP BY pos)),
e3_fin AS MATERIALIZED (
  SELECT pid, pos FROM (
    SELECT p.pid, c.pos, row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e3_c10 c) WHERE rn = 1),
e3_summary AS MATERIALIZED (
  SELECT CAST(c.pos AS INTEGER) AS cluster_id, CAST(count(*) AS BIGINT) AS size, c.ly6c, c.cd11b, c.sca1
  FROM e3_fin f JOIN e3_c10 c ON f.pos = c.pos
  GROUP BY c.pos, c.ly6c, c.cd11b, c.sca1),
e3_cost AS MATERIALIZED (
  SELECT count(DISTINCT pos) AS k_final, coalesce(sum(d2), 0) AS sse FROM (
    SELECT c.pos, (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1) AS d2,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e3_c10 c) WHERE rn = 1),
e4_c0 AS MATERIALIZED (SELECT row_number() OVER (ORDER BY cluster_id) AS pos, ly6c, cd11b, sca1 FROM centroid_sets WHERE set_id = 'tiny'),
e4_a1 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e4_c0 c) WHERE rn = 1),
e4_c1 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e4_a1 GROUP BY pos)),
e4_a2 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e4_c1 c) WHERE rn = 1),
e4_c2 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e4_a2 GROUP BY pos)),
e4_a3 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e4_c2 c) WHERE rn = 1),
e4_c3 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e4_a3 GROUP BY pos)),
e4_a4 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e4_c3 c) WHERE rn = 1),
e4_c4 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e4_a4 GROUP BY pos)),
e4_a5 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e4_c4 c) WHERE rn = 1),
e4_c5 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e4_a5 GROUP BY pos)),
e4_a6 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e4_c5 c) WHERE rn = 1),
e4_c6 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e4_a6 GROUP BY pos)),
e4_a7 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e4_c6 c) WHERE rn = 1),
e4_c7 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e4_a7 GROUP BY pos)),
e4_a8 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e4_c7 c) WHERE rn = 1),
e4_c8 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e4_a8 GROUP BY pos)),
e4_a9 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e4_c8 c) WHERE rn = 1),
e4_c9 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e4_a9 GROUP BY pos)),
e4_a10 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e4_c9 c) WHERE rn = 1),
e4_c10 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e4_a10 GROUP BY pos)),
e4_fin AS MATERIALIZED (
  SELECT pid, pos FROM (
    SELECT p.pid, c.pos, row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e4_c10 c) WHERE rn = 1),
e4_summary AS MATERIALIZED (
  SELECT CAST(c.pos AS INTEGER) AS cluster_id, CAST(count(*) AS BIGINT) AS size, c.ly6c, c.cd11b, c.sca1
  FROM e4_fin f JOIN e4_c10 c ON f.pos = c.pos
  GROUP BY c.pos, c.ly6c, c.cd11b, c.sca1),
e4_cost AS MATERIALIZED (
  SELECT count(DISTINCT pos) AS k_final, coalesce(sum(d2), 0) AS sse FROM (
    SELECT c.pos, (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1) AS d2,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e4_c10 c) WHERE rn = 1),
e5_c0 AS MATERIALIZED (SELECT row_number() OVER (ORDER BY cluster_id) AS pos, ly6c, cd11b, sca1 FROM centroid_sets WHERE set_id = 'unit4'),
e5_a1 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e5_c0 c) WHERE rn = 1),
e5_c1 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e5_a1 GROUP BY pos)),
e5_a2 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e5_c1 c) WHERE rn = 1),
e5_c2 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e5_a2 GROUP BY pos)),
e5_a3 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e5_c2 c) WHERE rn = 1),
e5_c3 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e5_a3 GROUP BY pos)),
e5_a4 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e5_c3 c) WHERE rn = 1),
e5_c4 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e5_a4 GROUP BY pos)),
e5_a5 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e5_c4 c) WHERE rn = 1),
e5_c5 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e5_a5 GROUP BY pos)),
e5_a6 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e5_c5 c) WHERE rn = 1),
e5_c6 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e5_a6 GROUP BY pos)),
e5_a7 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e5_c6 c) WHERE rn = 1),
e5_c7 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e5_a7 GROUP BY pos)),
e5_a8 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e5_c7 c) WHERE rn = 1),
e5_c8 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e5_a8 GROUP BY pos)),
e5_a9 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e5_c8 c) WHERE rn = 1),
e5_c9 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e5_a9 GROUP BY pos)),
e5_a10 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e5_c9 c) WHERE rn = 1),
e5_c10 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e5_a10 GROUP BY pos)),
e5_fin AS MATERIALIZED (
  SELECT pid, pos FROM (
    SELECT p.pid, c.pos, row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e5_c10 c) WHERE rn = 1),
e5_summary AS MATERIALIZED (
  SELECT CAST(c.pos AS INTEGER) AS cluster_id, CAST(count(*) AS BIGINT) AS size, c.ly6c, c.cd11b, c.sca1
  FROM e5_fin f JOIN e5_c10 c ON f.pos = c.pos
  GROUP BY c.pos, c.ly6c, c.cd11b, c.sca1),
e5_cost AS MATERIALIZED (
  SELECT count(DISTINCT pos) AS k_final, coalesce(sum(d2), 0) AS sse FROM (
    SELECT c.pos, (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1) AS d2,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e5_c10 c) WHERE rn = 1),
e6_c0 AS MATERIALIZED (SELECT row_number() OVER (ORDER BY cluster_id) AS pos, ly6c, cd11b, sca1 FROM centroid_sets WHERE set_id = 'unit5'),
e6_a1 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e6_c0 c) WHERE rn = 1),
e6_c1 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e6_a1 GROUP BY pos)),
e6_a2 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e6_c1 c) WHERE rn = 1),
e6_c2 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e6_a2 GROUP BY pos)),
e6_a3 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e6_c2 c) WHERE rn = 1),
e6_c3 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e6_a3 GROUP BY pos)),
e6_a4 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e6_c3 c) WHERE rn = 1),
e6_c4 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e6_a4 GROUP BY pos)),
e6_a5 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e6_c4 c) WHERE rn = 1),
e6_c5 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e6_a5 GROUP BY pos)),
e6_a6 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e6_c5 c) WHERE rn = 1),
e6_c6 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e6_a6 GROUP BY pos)),
e6_a7 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e6_c6 c) WHERE rn = 1),
e6_c7 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e6_a7 GROUP BY pos)),
e6_a8 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e6_c7 c) WHERE rn = 1),
e6_c8 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e6_a8 GROUP BY pos)),
e6_a9 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e6_c8 c) WHERE rn = 1),
e6_c9 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e6_a9 GROUP BY pos)),
e6_a10 AS MATERIALIZED (
  SELECT pid, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e6_c9 c) WHERE rn = 1),
e6_c10 AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
    FROM e6_a10 GROUP BY pos)),
e6_fin AS MATERIALIZED (
  SELECT pid, pos FROM (
    SELECT p.pid, c.pos, row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e6_c10 c) WHERE rn = 1),
e6_summary AS MATERIALIZED (
  SELECT CAST(c.pos AS INTEGER) AS cluster_id, CAST(count(*) AS BIGINT) AS size, c.ly6c, c.cd11b, c.sca1
  FROM e6_fin f JOIN e6_c10 c ON f.pos = c.pos
  GROUP BY c.pos, c.ly6c, c.cd11b, c.sca1),
e6_cost AS MATERIALIZED (
  SELECT count(DISTINCT pos) AS k_final, coalesce(sum(d2), 0) AS sse FROM (
    SELECT c.pos, (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1) AS d2,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM pts p CROSS JOIN e6_c10 c) WHERE rn = 1)
SELECT 'far1' AS set_id, CAST((SELECT count(*) FROM centroid_sets WHERE set_id = 'far1') AS INTEGER) AS k, CAST(k_final AS INTEGER) AS k_final, CAST(sse AS DOUBLE) AS sse FROM e0_cost
UNION ALL
SELECT 'gap3' AS set_id, CAST((SELECT count(*) FROM centroid_sets WHERE set_id = 'gap3') AS INTEGER) AS k, CAST(k_final AS INTEGER) AS k_final, CAST(sse AS DOUBLE) AS sse FROM e1_cost
UNION ALL
SELECT 'saved_big' AS set_id, CAST((SELECT count(*) FROM centroid_sets WHERE set_id = 'saved_big') AS INTEGER) AS k, CAST(k_final AS INTEGER) AS k_final, CAST(sse AS DOUBLE) AS sse FROM e2_cost
UNION ALL
SELECT 'single' AS set_id, CAST((SELECT count(*) FROM centroid_sets WHERE set_id = 'single') AS INTEGER) AS k, CAST(k_final AS INTEGER) AS k_final, CAST(sse AS DOUBLE) AS sse FROM e3_cost
UNION ALL
SELECT 'tiny' AS set_id, CAST((SELECT count(*) FROM centroid_sets WHERE set_id = 'tiny') AS INTEGER) AS k, CAST(k_final AS INTEGER) AS k_final, CAST(sse AS DOUBLE) AS sse FROM e4_cost
UNION ALL
SELECT 'unit4' AS set_id, CAST((SELECT count(*) FROM centroid_sets WHERE set_id = 'unit4') AS INTEGER) AS k, CAST(k_final AS INTEGER) AS k_final, CAST(sse AS DOUBLE) AS sse FROM e5_cost
UNION ALL
SELECT 'unit5' AS set_id, CAST((SELECT count(*) FROM centroid_sets WHERE set_id = 'unit5') AS INTEGER) AS k, CAST(k_final AS INTEGER) AS k_final, CAST(sse AS DOUBLE) AS sse FROM e6_cost
