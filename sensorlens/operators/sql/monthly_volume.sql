-- Observations per calendar month.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT date_trunc('month', observed_at)::DATE AS month, count(*) AS rows, count(DISTINCT station_id) AS stations,
       count(DISTINCT sensor_id) AS sensors, count(DISTINCT observed_at::DATE) AS days,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM obs GROUP BY 1
