-- Gaps over three hours per known station.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
p AS (SELECT station_id, sensor_id, (date_diff('microsecond', lag(observed_at) OVER (PARTITION BY station_id, sensor_id ORDER BY observed_at), observed_at) / 1e6) / 3600.0 AS h FROM obs),
g AS (SELECT * FROM p WHERE h > 3)
SELECT s.station_id, s.station_name, m.municipality_name, count(*) AS gaps, min(h) AS min_hours, max(h) AS max_hours,
       avg(h) AS mean_hours, sum(h) AS total_hours
FROM g JOIN stations s USING (station_id) LEFT JOIN municipalities m USING (municipality_id)
GROUP BY s.station_id, s.station_name, m.municipality_name
