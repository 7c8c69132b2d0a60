-- Per-sample counts of all and valid readings and the last load time.
SELECT sample, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000) AS BIGINT) AS n_valid,
       max(loaded_at) AS last_loaded_at
FROM readings GROUP BY sample
