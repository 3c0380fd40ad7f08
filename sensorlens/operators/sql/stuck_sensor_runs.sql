-- Stretches of six hours or more in which a series repeats one value without a gap over three hours.
WITH o AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value FROM logger_readings WHERE value IS NOT NULL),
b AS (SELECT *, CASE WHEN value = lag(value) OVER w AND observed_at <= lag(observed_at) OVER w + INTERVAL 3 HOUR THEN 0 ELSE 1 END AS begins
      FROM o WINDOW w AS (PARTITION BY station_id, sensor_id ORDER BY observed_at, value, reading_id)),
r AS (SELECT *, sum(begins) OVER (PARTITION BY station_id, sensor_id ORDER BY observed_at, value, reading_id) AS run FROM b)
SELECT station_id, sensor_id, min(observed_at) AS started_at, max(observed_at) AS ended_at, any_value(value) AS value,
       count(*) AS readings, (epoch_us(max(observed_at)) - epoch_us(min(observed_at))) / 3.6e9 AS run_hours
FROM r GROUP BY station_id, sensor_id, run HAVING max(observed_at) >= min(observed_at) + INTERVAL 6 HOUR
