-- Files loaded more than once.
SELECT export_file, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT line_no) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT loaded_at) AS BIGINT) AS n_loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM readings GROUP BY export_file HAVING count(*) > count(DISTINCT line_no)
