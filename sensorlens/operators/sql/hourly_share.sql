-- Observations per hour of day with their share of all.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT hour(observed_at)::INT AS hour, count(*) AS observations, 100.0 * count(*) / (SELECT count(*) FROM obs) AS share_pct
FROM obs GROUP BY 1
