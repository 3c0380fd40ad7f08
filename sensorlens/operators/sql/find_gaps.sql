-- Consecutive readings of a series more than three hours apart.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
p AS (SELECT station_id, sensor_id, lag(observed_at) OVER (PARTITION BY station_id, sensor_id ORDER BY observed_at) AS prev,
             observed_at FROM obs)
SELECT station_id, sensor_id, prev AS gap_start, observed_at AS gap_end, (date_diff('microsecond', prev, observed_at) / 1e6) / 3600.0 AS gap_hours
FROM p WHERE (date_diff('microsecond', prev, observed_at) / 1e6) > 3 * 3600
