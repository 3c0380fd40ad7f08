-- Daily rollup stored at 2025-06-01, days 2025-06-01..06 recomputed at 2025-06-08.
WITH a1 AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings WHERE loaded_at <= TIMESTAMP '2025-06-01'), a2 AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings WHERE loaded_at <= TIMESTAMP '2025-06-08'),
p AS (SELECT observed_at::DATE AS day, station_id, sensor_id, round((avg(value))::DECIMAL(38, 9), 2)::DOUBLE AS mean_value, round((stddev_samp(value))::DECIMAL(38, 9), 2)::DOUBLE AS stddev,
       max(value) AS max_value, min(value) AS min_value, count(*) AS n,
       arg_min_null(value, (observed_at, value IS NULL, value, reading_id)) AS first_value,
       arg_max_null(value, (observed_at, value IS NOT NULL, -value, -reading_id)) AS last_value
FROM a1 GROUP BY ALL), f AS (SELECT observed_at::DATE AS day, station_id, sensor_id, round((avg(value))::DECIMAL(38, 9), 2)::DOUBLE AS mean_value, round((stddev_samp(value))::DECIMAL(38, 9), 2)::DOUBLE AS stddev,
       max(value) AS max_value, min(value) AS min_value, count(*) AS n,
       arg_min_null(value, (observed_at, value IS NULL, value, reading_id)) AS first_value,
       arg_max_null(value, (observed_at, value IS NOT NULL, -value, -reading_id)) AS last_value
FROM a2 GROUP BY ALL)
SELECT * FROM p WHERE NOT (day BETWEEN DATE '2025-06-01' AND DATE '2025-06-06') UNION ALL SELECT * FROM f WHERE day BETWEEN DATE '2025-06-01' AND DATE '2025-06-06'
