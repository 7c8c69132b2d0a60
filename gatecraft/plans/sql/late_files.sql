-- Files first loaded more than a day after their last acquisition.
SELECT export_file, max(acquired_at) AS last_acquired_at, min(loaded_at) AS first_loaded_at,
       (epoch_us(min(loaded_at)) - epoch_us(max(acquired_at))) / 3600000000.0 AS lag_hours
FROM readings GROUP BY export_file
HAVING epoch_us(min(loaded_at)) - epoch_us(max(acquired_at)) > 24 * 3600000000
