-- Marker weights of the unit4 centres for the centroid plot.
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, CAST(size // 25 AS BIGINT) AS weight, ly6c, cd11b, sca1
FROM centroid_sets WHERE set_id = 'unit4'
