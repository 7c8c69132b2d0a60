-- Samples measured but unlisted, or listed but unmeasured.
SELECT sample, 'unlisted' AS side, CAST(count(*) AS BIGINT) AS n_readings FROM readings
WHERE sample NOT IN (SELECT sample FROM sample_sheet) GROUP BY sample
UNION ALL
SELECT DISTINCT sample, 'unmeasured' AS side, CAST(0 AS BIGINT) AS n_readings FROM sample_sheet
WHERE sample NOT IN (SELECT sample FROM readings)
