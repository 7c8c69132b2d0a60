-- A unit4 k-means summary per experiment of the current sheet rows.
WITH gpts AS MATERIALIZED (
  SELECT row_number() OVER () AS pid, p.ly6c, p.cd11b, p.sca1, c.experiment AS g
  FROM (SELECT sample, export_file, line_no, loaded_at, ly6c, cd11b, sca1
FROM readings
WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000 AND ly6c IS NOT NULL AND cd11b IS NOT NULL AND sca1 IS NOT NULL) p JOIN (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sample ORDER BY listed_at DESC, sheet_file DESC, researchers ASC NULLS FIRST) AS rn
  FROM sample_sheet) WHERE rn = 1) c USING (sample)),
g0 AS MATERIALIZED (
  SELECT e.g, s.pos, s.ly6c, s.cd11b, s.sca1 FROM (SELECT DISTINCT g FROM gpts) e CROSS JOIN (SELECT row_number() OVER (ORDER BY cluster_id) AS pos, ly6c, cd11b, sca1 FROM centroid_sets WHERE set_id = 'unit4') s),
ga1 AS MATERIALIZED (
  SELECT pid, g, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, p.g, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM gpts p JOIN g0 c ON p.g IS NOT DISTINCT FROM c.g) WHERE rn = 1),
g1 AS MATERIALIZED (
  SELECT g, row_number() OVER (PARTITION BY g ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT g, pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1 FROM ga1 GROUP BY g, pos)),
ga2 AS MATERIALIZED (
  SELECT pid, g, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, p.g, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM gpts p JOIN g1 c ON p.g IS NOT DISTINCT FROM c.g) WHERE rn = 1),
g2 AS MATERIALIZED (
  SELECT g, row_number() OVER (PARTITION BY g ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT g, pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1 FROM ga2 GROUP BY g, pos)),
ga3 AS MATERIALIZED (
  SELECT pid, g, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, p.g, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM gpts p JOIN g2 c ON p.g IS NOT DISTINCT FROM c.g) WHERE rn = 1),
g3 AS MATERIALIZED (
  SELECT g, row_number() OVER (PARTITION BY g ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT g, pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1 FROM ga3 GROUP BY g, pos)),
ga4 AS MATERIALIZED (
  SELECT pid, g, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, p.g, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM gpts p JOIN g3 c ON p.g IS NOT DISTINCT FROM c.g) WHERE rn = 1),
g4 AS MATERIALIZED (
  SELECT g, row_number() OVER (PARTITION BY g ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT g, pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1 FROM ga4 GROUP BY g, pos)),
ga5 AS MATERIALIZED (
  SELECT pid, g, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, p.g, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM gpts p JOIN g4 c ON p.g IS NOT DISTINCT FROM c.g) WHERE rn = 1),
g5 AS MATERIALIZED (
  SELECT g, row_number() OVER (PARTITION BY g ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT g, pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1 FROM ga5 GROUP BY g, pos)),
ga6 AS MATERIALIZED (
  SELECT pid, g, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, p.g, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM gpts p JOIN g5 c ON p.g IS NOT DISTINCT FROM c.g) WHERE rn = 1),
g6 AS MATERIALIZED (
  SELECT g, row_number() OVER (PARTITION BY g ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT g, pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1 FROM ga6 GROUP BY g, pos)),
ga7 AS MATERIALIZED (
  SELECT pid, g, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, p.g, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM gpts p JOIN g6 c ON p.g IS NOT DISTINCT FROM c.g) WHERE rn = 1),
g7 AS MATERIALIZED (
  SELECT g, row_number() OVER (PARTITION BY g ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT g, pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1 FROM ga7 GROUP BY g, pos)),
ga8 AS MATERIALIZED (
  SELECT pid, g, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, p.g, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM gpts p JOIN g7 c ON p.g IS NOT DISTINCT FROM c.g) WHERE rn = 1),
g8 AS MATERIALIZED (
  SELECT g, row_number() OVER (PARTITION BY g ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT g, pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1 FROM ga8 GROUP BY g, pos)),
ga9 AS MATERIALIZED (
  SELECT pid, g, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, p.g, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM gpts p JOIN g8 c ON p.g IS NOT DISTINCT FROM c.g) WHERE rn = 1),
g9 AS MATERIALIZED (
  SELECT g, row_number() OVER (PARTITION BY g ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT g, pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1 FROM ga9 GROUP BY g, pos)),
ga10 AS MATERIALIZED (
  SELECT pid, g, pos, ly6c, cd11b, sca1 FROM (
    SELECT p.pid, p.g, c.pos, p.ly6c, p.cd11b, p.sca1,
           row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM gpts p JOIN g9 c ON p.g IS NOT DISTINCT FROM c.g) WHERE rn = 1),
g10 AS MATERIALIZED (
  SELECT g, row_number() OVER (PARTITION BY g ORDER BY pos) AS pos, ly6c, cd11b, sca1 FROM (
    SELECT g, pos, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1 FROM ga10 GROUP BY g, pos)),
gfin AS MATERIALIZED (
  SELECT g, pos, count(*) AS size FROM (
    SELECT p.g, c.pos, row_number() OVER (PARTITION BY p.pid ORDER BY (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1), c.pos) AS rn
    FROM gpts p JOIN g10 c ON p.g IS NOT DISTINCT FROM c.g) WHERE rn = 1 GROUP BY g, pos)
SELECT c.g AS experiment, CAST(c.pos AS INTEGER) AS cluster_id, CAST(f.size AS BIGINT) AS size, c.ly6c, c.cd11b, c.sca1
FROM g10 c JOIN gfin f ON c.g IS NOT DISTINCT FROM f.g AND c.pos = f.pos
