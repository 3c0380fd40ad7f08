-- Monthly rollup stored at 2025-06-01, May and June recomputed at 2025-07-15.
WITH a1 AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings WHERE loaded_at <= TIMESTAMP '2025-06-01'), a2 AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings WHERE loaded_at <= TIMESTAMP '2025-07-15'),
p AS (SELECT date_trunc('month', observed_at)::DATE AS month, station_id, sensor_id, round((avg(value))::DECIMAL(38, 9), 2)::DOUBLE AS mean_value,
       round((stddev_samp(value))::DECIMAL(38, 9), 2)::DOUBLE AS stddev, round((quantile_cont(value, 0.5))::DECIMAL(38, 9), 2)::DOUBLE AS median,
       max(value) AS max_value, min(value) AS min_value, count(*) AS n
FROM a1 GROUP BY ALL), f AS (SELECT date_trunc('month', observed_at)::DATE AS month, station_id, sensor_id, round((avg(value))::DECIMAL(38, 9), 2)::DOUBLE AS mean_value,
       round((stddev_samp(value))::DECIMAL(38, 9), 2)::DOUBLE AS stddev, round((quantile_cont(value, 0.5))::DECIMAL(38, 9), 2)::DOUBLE AS median,
       max(value) AS max_value, min(value) AS min_value, count(*) AS n
FROM a2 GROUP BY ALL)
SELECT * FROM p WHERE NOT (month IN (DATE '2025-05-01', DATE '2025-06-01')) UNION ALL SELECT * FROM f WHERE month IN (DATE '2025-05-01', DATE '2025-06-01')
