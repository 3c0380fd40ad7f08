-- Pooled sampling intervals.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
steps AS (
    SELECT station_id, sensor_id,
           (date_diff('microsecond', lag(observed_at) OVER (PARTITION BY station_id, sensor_id ORDER BY observed_at), observed_at) / 1e6) / 60.0 AS minutes
    FROM obs
),
iv AS (SELECT * FROM steps WHERE minutes > 0 AND minutes <= 180),
md AS (SELECT minutes FROM iv GROUP BY minutes ORDER BY count(*) DESC, minutes LIMIT 1)
SELECT count(*) AS n, avg(minutes) AS mean_minutes, quantile_cont(minutes, 0.5) AS median_minutes,
       (SELECT minutes FROM md) AS mode_minutes, stddev_samp(minutes) AS stddev_minutes,
       quantile_cont(minutes, 0.25) AS q1_minutes, quantile_cont(minutes, 0.75) AS q3_minutes
FROM iv
