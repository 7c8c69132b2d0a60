-- Per sample: rows, valid rows, and rows failing each scatter limit.
SELECT sample,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000) AS BIGINT) AS n_valid,
       CAST(count(*) FILTER (WHERE fsc_a IS NULL OR ssc_a IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE fsc_a < 0) AS BIGINT) AS n_fsc_low,
       CAST(count(*) FILTER (WHERE fsc_a > 150000) AS BIGINT) AS n_fsc_high,
       CAST(count(*) FILTER (WHERE ssc_a < 0) AS BIGINT) AS n_ssc_low,
       CAST(count(*) FILTER (WHERE ssc_a > 150000) AS BIGINT) AS n_ssc_high
FROM readings GROUP BY sample
