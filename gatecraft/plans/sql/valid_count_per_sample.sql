-- Valid readings per sample, zero included.
SELECT sample, CAST(count(*) FILTER (WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000) AS BIGINT) AS n_valid
FROM readings GROUP BY sample
