-- Daily rollup per series.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT observed_at::DATE AS day, station_id, sensor_id, round((avg(value))::DECIMAL(38, 9), 2)::DOUBLE AS mean_value, round((stddev_samp(value))::DECIMAL(38, 9), 2)::DOUBLE AS stddev,
       max(value) AS max_value, min(value) AS min_value, count(*) AS n,
       arg_min_null(value, (observed_at, value IS NULL, value, reading_id)) AS first_value,
       arg_max_null(value, (observed_at, value IS NOT NULL, -value, -reading_id)) AS last_value
FROM obs GROUP BY ALL
