-- Rejected sample-sheet lines with their field count.
WITH sh AS (
  SELECT sheet_file, line_no, text, string_split(text, ',') AS f, CAST(len(string_split(text, ',')) AS INTEGER) AS n
  FROM (SELECT sheet_file, line_no,
               regexp_replace(regexp_replace(regexp_replace(line, '^\s+|\s+$', '', 'g'), '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') AS text
        FROM sheet_lines)),
sheet_classified AS (
  SELECT *, CASE WHEN text = '' THEN 'blank' WHEN f[1] = 'sample' THEN 'header'
                 WHEN n = 8 THEN 'accepted' ELSE 'rejected' END AS kind
  FROM sh)
SELECT sheet_file, line_no, n AS n_fields, text AS line FROM sheet_classified WHERE kind = 'rejected'
