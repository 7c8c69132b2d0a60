-- Per load: rows acquired before the newest acquisition of all earlier loads less two hours.
WITH loads AS (
  SELECT loaded_at, max(acquired_at) AS newest, min(acquired_at) AS oldest, count(*) AS n_rows FROM readings GROUP BY loaded_at
), marks AS (
  SELECT *, max(newest) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM loads
)
SELECT m.loaded_at, seen - INTERVAL 2 HOURS AS watermark, m.n_rows,
       count(r.acquired_at) FILTER (WHERE r.acquired_at < seen - INTERVAL 2 HOURS) AS n_late,
       greatest(coalesce(epoch_us(seen) - epoch_us(oldest), 0), 0) / 3.6e9 AS needed_hours
FROM marks m JOIN readings r USING (loaded_at) GROUP BY m.loaded_at, seen, oldest, m.n_rows
