-- Spacing of readings per station, sensors mixed.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
p AS (SELECT station_id, (date_diff('microsecond', lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at), observed_at) / 1e6) / 60.0 AS m FROM obs)
SELECT p.station_id, s.station_name, count(*) AS readings, round_even((min(m))::DECIMAL(38, 9), 3)::DOUBLE AS min_minutes, round_even((avg(m))::DECIMAL(38, 9), 3)::DOUBLE AS mean_minutes,
       round_even((max(m))::DECIMAL(38, 9), 3)::DOUBLE AS max_minutes, round_even((stddev_pop(m))::DECIMAL(38, 9), 3)::DOUBLE AS stddev_pop_minutes
FROM p LEFT JOIN stations s USING (station_id) GROUP BY p.station_id, s.station_name
