-- Clustering input: valid readings with all three markers.
SELECT sample, export_file, line_no, loaded_at, ly6c, cd11b, sca1
FROM readings
WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000 AND ly6c IS NOT NULL AND cd11b IS NOT NULL AND sca1 IS NOT NULL
