WITH o AS (
  SELECT r.sensor_id, r.value, r.station_id, s.station_name, m.municipality_id, m.municipality_name, z.zone_id, z.zone_name,
    d.department_id, d.department_name
  FROM (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings) r
  JOIN stations s USING (station_id) LEFT JOIN municipalities m ON m.municipality_id = s.municipality_id
  LEFT JOIN zones z ON z.zone_id = m.zone_id LEFT JOIN departments d ON d.department_id = m.department_id
  WHERE r.value BETWEEN 0 AND 40),
l AS (
  SELECT 'station' AS level, station_id AS id, station_name AS name, * FROM o
  UNION ALL SELECT 'municipality', CAST(municipality_id AS VARCHAR), municipality_name, * FROM o WHERE municipality_id IS NOT NULL
  UNION ALL SELECT 'zone', CAST(zone_id AS VARCHAR), zone_name, * FROM o WHERE zone_id IS NOT NULL
  UNION ALL SELECT 'department', CAST(department_id AS VARCHAR), department_name, * FROM o WHERE department_id IS NOT NULL
  UNION ALL SELECT 'network', 'all', 'all', * FROM o)
SELECT level, id, name, l.sensor_id, count(DISTINCT station_id) AS stations, count(*) AS observations, avg(value) AS mean_value,
  stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value, avg(value) - any_value(n.mean) AS departure
FROM l JOIN (SELECT sensor_id, avg(value) AS mean FROM o GROUP BY ALL) n ON n.sensor_id = l.sensor_id GROUP BY level, id, name, l.sensor_id
