-- Time covered by the observations.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT min(observed_at) AS first_at, max(observed_at) AS last_at,
       (date_diff('microsecond', min(observed_at), max(observed_at)) / 1e6) AS span_seconds, count(*) AS rows,
       count(DISTINCT station_id) AS stations, count(DISTINCT sensor_id) AS sensors,
       count(DISTINCT observed_at::DATE) AS days, count(*) / count(DISTINCT observed_at::DATE) AS rows_per_day
FROM obs
