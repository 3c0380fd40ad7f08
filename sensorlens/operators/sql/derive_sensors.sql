-- Distinct sensor codes and descriptions with their number of versions.
WITH d AS (SELECT DISTINCT sensor_code AS sensor_id, sensor_description AS sensor_name FROM raw_export
           WHERE sensor_code IS NOT NULL AND sensor_description IS NOT NULL)
SELECT sensor_id, sensor_name, count(*) OVER (PARTITION BY sensor_id) AS versions FROM d
