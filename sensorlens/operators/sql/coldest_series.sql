-- The ten series with the lowest mean.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT station_id, sensor_id, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM obs WHERE value IS NOT NULL GROUP BY station_id, sensor_id
ORDER BY mean_value, station_id, sensor_id LIMIT 10
