-- Stretches of a station's observations without more than three hours between two of them.
WITH o AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
s AS (SELECT *, CASE WHEN observed_at - lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) <= INTERVAL 3 HOUR
                     THEN 0 ELSE 1 END AS opens FROM o),
n AS (SELECT *, sum(opens) OVER (PARTITION BY station_id ORDER BY observed_at) AS session FROM s)
SELECT station_id, min(observed_at) AS session_start, max(observed_at) AS session_end,
       count(*) AS observations, count(DISTINCT sensor_id) AS sensors
FROM n GROUP BY station_id, session
