-- Municipality rollup stored at 2025-06-01, days 2025-06-01..06 recomputed at 2025-06-08.
WITH a1 AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings WHERE loaded_at <= TIMESTAMP '2025-06-01'), a2 AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings WHERE loaded_at <= TIMESTAMP '2025-06-08'),
p AS (SELECT o.observed_at::DATE AS day, m.municipality_id, m.municipality_name, round((avg(o.value))::DECIMAL(38, 9), 2)::DOUBLE AS mean_value,
       round((stddev_samp(o.value))::DECIMAL(38, 9), 2)::DOUBLE AS stddev, max(o.value) AS max_value, min(o.value) AS min_value, count(*) AS n,
       count(DISTINCT o.station_id) AS stations
FROM a1 o JOIN stations s USING (station_id) JOIN municipalities m ON m.municipality_id = s.municipality_id
GROUP BY ALL), f AS (SELECT o.observed_at::DATE AS day, m.municipality_id, m.municipality_name, round((avg(o.value))::DECIMAL(38, 9), 2)::DOUBLE AS mean_value,
       round((stddev_samp(o.value))::DECIMAL(38, 9), 2)::DOUBLE AS stddev, max(o.value) AS max_value, min(o.value) AS min_value, count(*) AS n,
       count(DISTINCT o.station_id) AS stations
FROM a2 o JOIN stations s USING (station_id) JOIN municipalities m ON m.municipality_id = s.municipality_id
GROUP BY ALL)
SELECT * FROM p WHERE NOT (day BETWEEN DATE '2025-06-01' AND DATE '2025-06-06') UNION ALL SELECT * FROM f WHERE day BETWEEN DATE '2025-06-01' AND DATE '2025-06-06'
