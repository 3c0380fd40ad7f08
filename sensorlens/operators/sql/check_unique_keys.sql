-- Repeated values of primary and unique keys.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT 'observations' AS table_name, 'reading_id' AS key_columns, reading_id::VARCHAR AS key_value, count(*) AS rows FROM obs WHERE reading_id IS NOT NULL GROUP BY reading_id HAVING count(*) > 1
UNION ALL
SELECT 'observations' AS table_name, 'station_id,sensor_id,observed_at' AS key_columns, concat_ws('|', station_id, sensor_id, (CASE WHEN microsecond(observed_at) % 1000000 = 0 THEN strftime(observed_at, '%Y-%m-%d %H:%M:%S') ELSE rtrim(strftime(observed_at, '%Y-%m-%d %H:%M:%S.%f'), '0') END)) AS key_value, count(*) AS rows FROM obs WHERE station_id IS NOT NULL AND sensor_id IS NOT NULL AND observed_at IS NOT NULL GROUP BY station_id, sensor_id, observed_at HAVING count(*) > 1
UNION ALL
SELECT 'stations' AS table_name, 'station_id' AS key_columns, station_id AS key_value, count(*) AS rows FROM stations WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1
UNION ALL
SELECT 'stations' AS table_name, 'latitude,longitude' AS key_columns, concat_ws('|', latitude::VARCHAR, longitude::VARCHAR) AS key_value, count(*) AS rows FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY latitude, longitude HAVING count(*) > 1
UNION ALL
SELECT 'sensors' AS table_name, 'sensor_id' AS key_columns, sensor_id AS key_value, count(*) AS rows FROM sensors WHERE sensor_id IS NOT NULL GROUP BY sensor_id HAVING count(*) > 1
UNION ALL
SELECT 'sensors' AS table_name, 'sensor_name' AS key_columns, sensor_name AS key_value, count(*) AS rows FROM sensors WHERE sensor_name IS NOT NULL GROUP BY sensor_name HAVING count(*) > 1
UNION ALL
SELECT 'municipalities' AS table_name, 'municipality_id' AS key_columns, municipality_id::VARCHAR AS key_value, count(*) AS rows FROM municipalities WHERE municipality_id IS NOT NULL GROUP BY municipality_id HAVING count(*) > 1
UNION ALL
SELECT 'municipalities' AS table_name, 'municipality_name,department_id' AS key_columns, concat_ws('|', municipality_name, department_id::VARCHAR) AS key_value, count(*) AS rows FROM municipalities WHERE municipality_name IS NOT NULL AND department_id IS NOT NULL GROUP BY municipality_name, department_id HAVING count(*) > 1
UNION ALL
SELECT 'zones' AS table_name, 'zone_id' AS key_columns, zone_id::VARCHAR AS key_value, count(*) AS rows FROM zones WHERE zone_id IS NOT NULL GROUP BY zone_id HAVING count(*) > 1
UNION ALL
SELECT 'zones' AS table_name, 'zone_name' AS key_columns, zone_name AS key_value, count(*) AS rows FROM zones WHERE zone_name IS NOT NULL GROUP BY zone_name HAVING count(*) > 1
UNION ALL
SELECT 'departments' AS table_name, 'department_id' AS key_columns, department_id::VARCHAR AS key_value, count(*) AS rows FROM departments WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) > 1
UNION ALL
SELECT 'departments' AS table_name, 'department_name' AS key_columns, department_name AS key_value, count(*) AS rows FROM departments WHERE department_name IS NOT NULL GROUP BY department_name HAVING count(*) > 1
