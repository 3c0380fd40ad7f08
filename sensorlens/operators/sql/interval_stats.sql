-- Sampling cadence per series.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
steps AS (
    SELECT station_id, sensor_id,
           (date_diff('microsecond', lag(observed_at) OVER (PARTITION BY station_id, sensor_id ORDER BY observed_at), observed_at) / 1e6) / 60.0 AS minutes
    FROM obs
),
iv AS (SELECT * FROM steps WHERE minutes > 0 AND minutes <= 180)
SELECT station_id, sensor_id, count(*) AS n, min(minutes) AS min_minutes, max(minutes) AS max_minutes,
       avg(minutes) AS mean_minutes, quantile_cont(minutes, 0.5) AS median_minutes, stddev_samp(minutes) AS stddev_minutes
FROM iv GROUP BY station_id, sensor_id
