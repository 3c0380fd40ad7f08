SELECT *, count(*) OVER w AS n, avg(value) OVER w AS mean_value, stddev_samp(value) OVER w AS stddev
FROM (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value FROM readings WHERE value BETWEEN 0 AND 40)
WINDOW w AS (PARTITION BY station_id, sensor_id ORDER BY observed_at RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW)
