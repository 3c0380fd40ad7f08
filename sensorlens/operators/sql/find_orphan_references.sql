-- Foreign-key values without a parent.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT 'municipalities.department_id' AS reference, department_id::VARCHAR AS value, count(*) AS rows FROM municipalities WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments) GROUP BY department_id
UNION ALL
SELECT 'municipalities.zone_id' AS reference, zone_id::VARCHAR AS value, count(*) AS rows FROM municipalities WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones) GROUP BY zone_id
UNION ALL
SELECT 'stations.municipality_id' AS reference, municipality_id::VARCHAR AS value, count(*) AS rows FROM stations WHERE municipality_id IS NOT NULL AND municipality_id NOT IN (SELECT municipality_id FROM municipalities) GROUP BY municipality_id
UNION ALL
SELECT 'readings.station_id' AS reference, station_id::VARCHAR AS value, count(*) AS rows FROM obs WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM stations) GROUP BY station_id
UNION ALL
SELECT 'readings.sensor_id' AS reference, sensor_id::VARCHAR AS value, count(*) AS rows FROM obs WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensors) GROUP BY sensor_id
