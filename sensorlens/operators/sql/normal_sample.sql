-- The earliest ten thousand observations inside the normal range.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT reading_id, station_id, sensor_id, observed_at, value FROM obs WHERE value BETWEEN 5 AND 35
ORDER BY observed_at, station_id, sensor_id, value, reading_id LIMIT 10000
