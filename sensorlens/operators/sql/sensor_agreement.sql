-- Differences between a station's two air-temperature sensors at equal times, and their drift per day.
WITH o AS (SELECT DISTINCT * FROM logger_readings WHERE value BETWEEN 0 AND 40 AND sensor_id IN ('0137', '0142')),
t AS (SELECT station_id, observed_at, avg(value) FILTER (sensor_id = '0137') AS a, avg(value) FILTER (sensor_id = '0142') AS b
      FROM o GROUP BY ALL)
SELECT station_id, count(b - a) AS n, avg(b - a) AS mean_diff, stddev_samp(b - a) AS stddev_diff, min(b - a) AS min_diff,
       max(b - a) AS max_diff,
       CASE WHEN count(b - a) > 1 THEN regr_slope(b - a, epoch_us(observed_at) / 8.64e10 - 20000) END AS drift_per_day
FROM t GROUP BY station_id HAVING count(a) > 0 AND count(b) > 0
