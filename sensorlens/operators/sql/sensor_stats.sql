-- Value statistics per sensor over all stations.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT o.sensor_id, se.sensor_name, count(DISTINCT o.station_id) AS stations, count(o.value) AS n,
       min(o.value) AS min_value, max(o.value) AS max_value, avg(o.value) AS mean_value,
       stddev_samp(o.value) AS stddev, quantile_cont(o.value, 0.5) AS median
FROM obs o LEFT JOIN sensors se USING (sensor_id) WHERE o.value IS NOT NULL GROUP BY o.sensor_id, se.sensor_name
