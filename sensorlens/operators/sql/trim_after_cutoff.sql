-- Observations before 2025-11-01.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT * FROM obs WHERE observed_at < TIMESTAMP '2025-11-01'
