-- The ten most recent monthly rollup rows.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT date_trunc('month', observed_at)::DATE AS month, station_id, sensor_id, round((avg(value))::DECIMAL(38, 9), 2)::DOUBLE AS mean_value,
       round((stddev_samp(value))::DECIMAL(38, 9), 2)::DOUBLE AS stddev, round((quantile_cont(value, 0.5))::DECIMAL(38, 9), 2)::DOUBLE AS median,
       max(value) AS max_value, min(value) AS min_value, count(*) AS n
FROM obs GROUP BY ALL
ORDER BY month DESC, station_id, sensor_id LIMIT 10
