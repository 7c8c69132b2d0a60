-- Points per square of Ly6C and CD11b and nearest centre.
WITH points AS (
  SELECT ly6c, cd11b, sca1, row_number() OVER () AS id FROM readings
  WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000
    AND isfinite(ly6c) AND isfinite(cd11b) AND isfinite(sca1)
), labelled AS (
  SELECT p.id, p.ly6c, p.cd11b, min(row(
    (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b) + (p.sca1 - c.sca1) * (p.sca1 - c.sca1),
    c.cluster_id)) AS best
  FROM points p, centroid_sets c WHERE c.set_id = 'unit4' GROUP BY ALL
)
SELECT CAST(floor(ly6c / 0.0625) AS BIGINT) AS x_bin, CAST(floor(cd11b / 0.0625) AS BIGINT) AS y_bin, best[2] AS cluster_id,
       count(*) AS n_points
FROM labelled GROUP BY ALL
