-- Share of valid readings per instrument of the current sheet row.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sample ORDER BY listed_at DESC, sheet_file DESC, researchers ASC NULLS FIRST) AS rn
  FROM sample_sheet) WHERE rn = 1)
SELECT c.instrument, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000) AS BIGINT) AS n_valid,
       CAST(count(*) FILTER (WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000) AS DOUBLE) / count(*) AS valid_rate
FROM readings r JOIN cur c USING (sample) GROUP BY c.instrument
