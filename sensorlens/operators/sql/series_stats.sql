-- Value distribution per series.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT station_id, sensor_id, count(value) AS n, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, stddev_samp(value) AS stddev
FROM obs WHERE value IS NOT NULL GROUP BY station_id, sensor_id
