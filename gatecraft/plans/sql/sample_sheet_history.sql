-- Versions of each sample's listing; equal content on consecutive listings is one version.
WITH listed AS (
  SELECT * FROM sample_sheet
  QUALIFY row_number() OVER (
    PARTITION BY sample, listed_at
    ORDER BY sheet_file DESC, researchers NULLS FIRST, date NULLS FIRST, experiment NULLS FIRST, day NULLS FIRST,
             subject NULLS FIRST, kind NULLS FIRST, instrument NULLS FIRST) = 1
), compared AS (
  SELECT *, row(researchers, date, experiment, day, subject, kind, instrument) AS content,
         lag(row(researchers, date, experiment, day, subject, kind, instrument)) OVER w AS earlier,
         row_number() OVER w AS n
  FROM listed WINDOW w AS (PARTITION BY sample ORDER BY listed_at)
), started AS (
  SELECT * FROM compared WHERE n = 1 OR content IS DISTINCT FROM earlier
)
SELECT sample, CAST(row_number() OVER v AS INTEGER) AS version, date, experiment, day, subject, kind, instrument,
       researchers, listed_at AS valid_from, lead(listed_at) OVER v AS valid_to
FROM started WINDOW v AS (PARTITION BY sample ORDER BY listed_at)
