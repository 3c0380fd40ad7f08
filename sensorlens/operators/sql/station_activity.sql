-- Activity per known station with data.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT s.station_id, s.station_name, count(DISTINCT o.sensor_id) AS sensors, count(*) AS rows,
       min(o.observed_at) AS first_at, max(o.observed_at) AS last_at,
       (date_diff('microsecond', min(o.observed_at), max(o.observed_at)) / 1e6) / 3600.0 AS active_hours,
       count(DISTINCT o.observed_at::DATE) AS days
FROM obs o JOIN stations s USING (station_id) GROUP BY s.station_id, s.station_name
