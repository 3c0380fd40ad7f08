-- Stored rows per table.
SELECT 'readings' AS table_name, count(*) AS rows FROM readings
UNION ALL SELECT 'stations', count(*) FROM stations
UNION ALL SELECT 'sensors', count(*) FROM sensors
UNION ALL SELECT 'municipalities', count(*) FROM municipalities
UNION ALL SELECT 'zones', count(*) FROM zones
UNION ALL SELECT 'departments', count(*) FROM departments
