-- The ranking from raw sheet and measurement lines.
WITH exp AS (
  SELECT export_file, line_no, text, string_split(text, ',') AS f, len(string_split(text, ',')) AS n
  FROM (SELECT export_file, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM export_lines)),
checked AS (
  SELECT *,
         text = '' AS blank,
         coalesce(n >= 2 AND f[2] = 'FSC-A', false) AS header,
         coalesce(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
                  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL, false) AS scatter_ok,
         coalesce(regexp_full_match(f[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[7] AS DOUBLE))
                  AND regexp_full_match(f[8], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[8] AS DOUBLE))
                  AND regexp_full_match(f[12], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[12] AS DOUBLE)), false) AS marker_ok
  FROM exp),
classified AS (
  SELECT *,
         CASE WHEN blank THEN 'blank' WHEN header THEN 'header'
              WHEN n >= 12 AND scatter_ok AND marker_ok THEN 'accepted' ELSE 'rejected' END AS kind,
         CASE WHEN n < 12 THEN 'short' WHEN NOT scatter_ok THEN 'scatter' WHEN NOT marker_ok THEN 'marker' END AS reason
  FROM checked),
sh AS (
  SELECT sheet_file, line_no, text, string_split(text, ',') AS f, CAST(len(string_split(text, ',')) AS INTEGER) AS n
  FROM (SELECT sheet_file, line_no,
               regexp_replace(regexp_replace(regexp_replace(line, '^\s+|\s+$', '', 'g'), '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') AS text
        FROM sheet_lines)),
sheet_classified AS (
  SELECT *, CASE WHEN text = '' THEN 'blank' WHEN f[1] = 'sample' THEN 'header'
                 WHEN n = 8 THEN 'accepted' ELSE 'rejected' END AS kind
  FROM sh),
scatter AS (
  SELECT f[1] AS sample, TRY_CAST(f[2] AS BIGINT) AS fsc_a, TRY_CAST(f[3] AS BIGINT) AS ssc_a FROM classified
  WHERE NOT blank AND NOT header AND n >= 3 AND scatter_ok),
counts AS (SELECT sample, count(*) FILTER (WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000) AS c FROM scatter GROUP BY sample),
names AS (SELECT f[1] AS sample, unnest(string_split(regexp_replace(f[8], '^\s+|\s+$', '', 'g'), '; ')) AS researcher
          FROM sheet_classified WHERE kind = 'accepted')
SELECT researcher, CAST(sum(c) AS BIGINT) AS n_valid FROM names JOIN counts USING (sample)
GROUP BY researcher ORDER BY n_valid DESC, researcher
