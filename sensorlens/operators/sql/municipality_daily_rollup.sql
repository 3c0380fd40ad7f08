-- Daily rollup per municipality.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT o.observed_at::DATE AS day, m.municipality_id, m.municipality_name, round((avg(o.value))::DECIMAL(38, 9), 2)::DOUBLE AS mean_value,
       round((stddev_samp(o.value))::DECIMAL(38, 9), 2)::DOUBLE AS stddev, max(o.value) AS max_value, min(o.value) AS min_value, count(*) AS n,
       count(DISTINCT o.station_id) AS stations
FROM obs o JOIN stations s USING (station_id) JOIN municipalities m ON m.municipality_id = s.municipality_id
GROUP BY ALL
