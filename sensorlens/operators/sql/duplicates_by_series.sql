-- Repeated groups and surplus rows per series.
WITH g AS (SELECT station_id, sensor_id, count(*) AS n FROM readings
           GROUP BY station_id, sensor_id, observed_at, value, unit HAVING count(*) > 1)
SELECT g.station_id, s.station_name, g.sensor_id, se.sensor_name, count(*) AS duplicate_groups, sum(n - 1) AS surplus_rows
FROM g LEFT JOIN stations s USING (station_id) LEFT JOIN sensors se USING (sensor_id)
GROUP BY g.station_id, s.station_name, g.sensor_id, se.sensor_name
