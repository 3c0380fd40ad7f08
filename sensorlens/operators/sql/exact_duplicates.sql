-- Stored readings repeated on series, time, value and unit.
SELECT station_id, sensor_id, observed_at, value, unit, count(*) AS n, count(*) - 1 AS surplus
FROM readings GROUP BY station_id, sensor_id, observed_at, value, unit HAVING count(*) > 1
