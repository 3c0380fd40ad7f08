-- Null and over-long columns of the six tables.
WITH v AS (
    SELECT 'readings' AS table_name, reading_id::VARCHAR AS row_key,
           [CASE WHEN reading_id IS NULL THEN 'null:reading_id' END, CASE WHEN station_id IS NULL THEN 'null:station_id' END,
            CASE WHEN length(station_id) > 10 THEN 'length:station_id' END,
            CASE WHEN sensor_id IS NULL THEN 'null:sensor_id' END, CASE WHEN length(sensor_id) > 4 THEN 'length:sensor_id' END,
            CASE WHEN observed_at IS NULL THEN 'null:observed_at' END, CASE WHEN value IS NULL THEN 'null:value' END,
            CASE WHEN unit IS NULL THEN 'null:unit' END, CASE WHEN length(unit) > 4 THEN 'length:unit' END,
            CASE WHEN loaded_at IS NULL THEN 'null:loaded_at' END] AS rules
    FROM readings
    UNION ALL
    SELECT 'stations', station_id, [CASE WHEN station_id IS NULL THEN 'null:station_id' END,
            CASE WHEN length(station_id) > 10 THEN 'length:station_id' END,
            CASE WHEN station_name IS NULL THEN 'null:station_name' END, CASE WHEN length(station_name) > 100 THEN 'length:station_name' END,
            CASE WHEN municipality_id IS NULL THEN 'null:municipality_id' END, CASE WHEN latitude IS NULL THEN 'null:latitude' END,
            CASE WHEN longitude IS NULL THEN 'null:longitude' END]
    FROM stations
    UNION ALL
    SELECT 'sensors', sensor_id, [CASE WHEN sensor_id IS NULL THEN 'null:sensor_id' END, CASE WHEN length(sensor_id) > 4 THEN 'length:sensor_id' END,
            CASE WHEN sensor_name IS NULL THEN 'null:sensor_name' END, CASE WHEN length(sensor_name) > 100 THEN 'length:sensor_name' END]
    FROM sensors
    UNION ALL
    SELECT 'municipalities', municipality_id::VARCHAR, [CASE WHEN municipality_id IS NULL THEN 'null:municipality_id' END,
            CASE WHEN municipality_name IS NULL THEN 'null:municipality_name' END,
            CASE WHEN length(municipality_name) > 100 THEN 'length:municipality_name' END,
            CASE WHEN department_id IS NULL THEN 'null:department_id' END, CASE WHEN zone_id IS NULL THEN 'null:zone_id' END]
    FROM municipalities
    UNION ALL
    SELECT 'zones', zone_id::VARCHAR, [CASE WHEN zone_id IS NULL THEN 'null:zone_id' END, CASE WHEN zone_name IS NULL THEN 'null:zone_name' END,
            CASE WHEN length(zone_name) > 100 THEN 'length:zone_name' END]
    FROM zones
    UNION ALL
    SELECT 'departments', department_id::VARCHAR, [CASE WHEN department_id IS NULL THEN 'null:department_id' END,
            CASE WHEN department_name IS NULL THEN 'null:department_name' END,
            CASE WHEN length(department_name) > 100 THEN 'length:department_name' END]
    FROM departments
)
SELECT table_name, row_key, rule FROM (SELECT table_name, row_key, unnest(rules) AS rule FROM v) WHERE rule IS NOT NULL
