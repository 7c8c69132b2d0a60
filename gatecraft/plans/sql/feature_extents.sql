-- Feature ranges over all points and the 2-D axis limits.
SELECT min(ly6c) AS min_ly6c, max(ly6c) AS max_ly6c, min(cd11b) AS min_cd11b, max(cd11b) AS max_cd11b,
       min(sca1) AS min_sca1, max(sca1) AS max_sca1,
       CASE WHEN count(*) > 0 THEN least(min(ly6c), 0.0) END AS x_lo,
       CASE WHEN count(*) > 0 THEN greatest(max(ly6c), 2.0) END AS x_hi,
       CASE WHEN count(*) > 0 THEN least(min(cd11b), 0.0) END AS y_lo,
       CASE WHEN count(*) > 0 THEN greatest(max(cd11b), 2.0) END AS y_hi
FROM (SELECT sample, export_file, line_no, loaded_at, ly6c, cd11b, sca1
FROM readings
WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000 AND ly6c IS NOT NULL AND cd11b IS NOT NULL AND sca1 IS NOT NULL)
