-- Observations and first and last time per known station.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT m.municipality_name, s.station_id, s.station_name, count(*) AS rows, min(o.observed_at) AS first_at,
       max(o.observed_at) AS last_at
FROM obs o JOIN stations s USING (station_id) LEFT JOIN municipalities m USING (municipality_id)
GROUP BY m.municipality_name, s.station_id, s.station_name
