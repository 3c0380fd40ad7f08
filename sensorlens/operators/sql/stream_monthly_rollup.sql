-- Monthly rollup over observations that arrived within three months of their month's start.
WITH c AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings WHERE loaded_at <= date_trunc('month', observed_at)::DATE + INTERVAL 3 MONTH)
SELECT date_trunc('month', observed_at)::DATE AS month, station_id, sensor_id, round((avg(value))::DECIMAL(38, 9), 2)::DOUBLE AS mean_value,
       round((stddev_samp(value))::DECIMAL(38, 9), 2)::DOUBLE AS stddev, round((quantile_cont(value, 0.5))::DECIMAL(38, 9), 2)::DOUBLE AS median,
       max(value) AS max_value, min(value) AS min_value, count(*) AS n
FROM c GROUP BY ALL
