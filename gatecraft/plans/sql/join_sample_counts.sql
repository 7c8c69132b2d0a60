-- Every listing of a measured sample with the sample's valid count.
WITH counts AS (SELECT sample, count(*) FILTER (WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000) AS n FROM readings GROUP BY sample),
names AS (SELECT sample, unnest(string_split(regexp_replace(coalesce(researchers, ''), '^\s+|\s+$', '', 'g'), '; ')) AS researcher
FROM sample_sheet)
SELECT researcher, sample, CAST(n AS BIGINT) AS n_valid FROM names JOIN counts USING (sample)
