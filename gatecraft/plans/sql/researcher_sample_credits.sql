-- Listings, valid count and credit per researcher and measured sample.
WITH counts AS (SELECT sample, count(*) FILTER (WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000) AS n FROM readings GROUP BY sample),
names AS (SELECT sample, unnest(string_split(regexp_replace(coalesce(researchers, ''), '^\s+|\s+$', '', 'g'), '; ')) AS researcher
FROM sample_sheet),
listed AS (SELECT researcher, sample, count(*) AS n_listings FROM names GROUP BY ALL)
SELECT researcher, sample, CAST(n_listings AS BIGINT) AS n_listings, CAST(n AS BIGINT) AS n_valid,
       CAST(n_listings * n AS BIGINT) AS credit
FROM listed JOIN counts USING (sample)
