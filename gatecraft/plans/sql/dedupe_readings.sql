-- The earliest delivery of each export file line.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY export_file, line_no ORDER BY loaded_at) AS rn FROM readings) WHERE rn = 1
