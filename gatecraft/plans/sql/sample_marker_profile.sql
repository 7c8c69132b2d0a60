-- Per sample: points and each marker's mean and sample standard deviation.
SELECT sample, CAST(count(*) AS BIGINT) AS n_points,
       avg(ly6c) AS mean_ly6c, stddev_samp(ly6c) AS sd_ly6c,
       avg(cd11b) AS mean_cd11b, stddev_samp(cd11b) AS sd_cd11b,
       avg(sca1) AS mean_sca1, stddev_samp(sca1) AS sd_sca1
FROM readings
WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000
  AND ly6c IS NOT NULL AND cd11b IS NOT NULL AND sca1 IS NOT NULL
GROUP BY sample
