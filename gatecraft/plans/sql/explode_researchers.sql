-- One row per listed name with its 1-based position.
SELECT sample, pieces[i] AS researcher, CAST(i AS INTEGER) AS position
FROM (SELECT sample, string_split(regexp_replace(coalesce(researchers, ''), '^\s+|\s+$', '', 'g'), '; ') AS pieces
      FROM sample_sheet) s, range(1, len(pieces) + 1) r(i)
