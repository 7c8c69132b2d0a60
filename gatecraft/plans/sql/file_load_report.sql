-- Lines per measurement file by kind, and accepted lines passing the gate.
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
  FROM checked)
SELECT export_file, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE kind = 'blank') AS BIGINT) AS n_blank,
       CAST(count(*) FILTER (WHERE kind = 'header') AS BIGINT) AS n_header,
       CAST(count(*) FILTER (WHERE kind = 'accepted') AS BIGINT) AS n_accepted,
       CAST(count(*) FILTER (WHERE kind = 'rejected') AS BIGINT) AS n_rejected,
       CAST(count(*) FILTER (WHERE kind = 'accepted' AND TRY_CAST(f[2] AS BIGINT) BETWEEN 0 AND 150000
                              AND TRY_CAST(f[3] AS BIGINT) BETWEEN 0 AND 150000) AS BIGINT) AS n_valid
FROM classified GROUP BY export_file
