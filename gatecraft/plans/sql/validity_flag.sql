-- Every reading flagged 1 when it passes the scatter gate.
SELECT sample, export_file, line_no, loaded_at,
       CAST(CASE WHEN fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000 THEN 1 ELSE 0 END AS INTEGER) AS valid
FROM readings
