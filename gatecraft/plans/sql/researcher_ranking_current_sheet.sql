-- The ranking with only each sample's current sheet row.
WITH counts AS (SELECT sample, count(*) FILTER (WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000) AS n FROM readings GROUP BY sample),
cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sample ORDER BY listed_at DESC, sheet_file DESC, researchers ASC NULLS FIRST) AS rn
  FROM sample_sheet) WHERE rn = 1),
names AS (SELECT sample, unnest(string_split(regexp_replace(coalesce(researchers, ''), '^\s+|\s+$', '', 'g'), '; ')) AS researcher
FROM cur)
SELECT researcher, CAST(sum(n) AS BIGINT) AS n_valid
FROM names JOIN counts USING (sample)
GROUP BY researcher ORDER BY n_valid DESC, researcher
