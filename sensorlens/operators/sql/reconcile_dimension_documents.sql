WITH bodies AS (
  SELECT DISTINCT collection, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS body
  FROM doc_exports
  WHERE collection <> 'observations'
), texts AS (
  SELECT collection, body ->> '$.id' AS id,
    CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN body ->> '$.name' END AS name,
    CASE WHEN json_type(body, '$.code') = 'VARCHAR' THEN body ->> '$.code' END AS code,
    CASE WHEN json_type(body, '$.department_name') = 'VARCHAR' THEN body ->> '$.department_name' END AS department,
    CASE WHEN json_type(body, '$.zone_name') = 'VARCHAR' THEN body ->> '$.zone_name' END AS zone,
    CASE WHEN json_type(body, '$.municipality_name') = 'VARCHAR' THEN body ->> '$.municipality_name' END AS municipality,
    CASE WHEN json_type(body, '$.latitude') <> 'VARCHAR' THEN TRY_CAST(body ->> '$.latitude' AS DOUBLE) END AS latitude,
    CASE WHEN json_type(body, '$.longitude') <> 'VARCHAR' THEN TRY_CAST(body ->> '$.longitude' AS DOUBLE) END AS longitude
  FROM bodies
), document_fields AS (
  SELECT collection, name AS row_key, '' AS field, '' AS value FROM texts WHERE collection = 'departments'
  UNION ALL
  SELECT collection, id, unnest(['', 'name']), unnest(['', name]) FROM texts WHERE collection IN ('zones', 'sensors')
  UNION ALL
  SELECT collection, name || '|' || department, unnest(['', 'zone_name']), unnest(['', zone])
  FROM texts WHERE collection = 'municipalities'
  UNION ALL
  SELECT collection, code, unnest(['', 'name', 'latitude', 'longitude', 'municipality_name']),
    unnest(['', name, latitude::VARCHAR, longitude::VARCHAR, municipality])
  FROM texts WHERE collection = 'stations'
), table_fields AS (
  SELECT 'departments' AS collection, department_name AS row_key, '' AS field, '' AS value FROM departments
  UNION ALL
  SELECT 'zones', zone_id::VARCHAR, unnest(['', 'name']), unnest(['', zone_name]) FROM zones
  UNION ALL
  SELECT 'sensors', sensor_id, unnest(['', 'name']), unnest(['', sensor_name]) FROM sensors
  UNION ALL
  SELECT 'municipalities', municipality_name || '|' || department_name, unnest(['', 'zone_name']), unnest(['', zone_name])
  FROM municipalities LEFT JOIN departments USING (department_id) LEFT JOIN zones USING (zone_id)
  UNION ALL
  SELECT 'stations', station_id, unnest(['', 'name', 'latitude', 'longitude', 'municipality_name']),
    unnest(['', station_name, latitude::VARCHAR, longitude::VARCHAR, municipality_name])
  FROM stations LEFT JOIN municipalities USING (municipality_id)
)
SELECT DISTINCT coalesce(d.collection, t.collection) AS collection, coalesce(d.row_key, t.row_key) AS row_key,
  CASE WHEN d.collection IS NULL THEN 'missing' WHEN t.collection IS NULL THEN 'unexpected' ELSE 'differs:' || d.field END AS finding
FROM document_fields d
FULL JOIN table_fields t ON d.collection = t.collection AND d.row_key = t.row_key AND d.field = t.field
WHERE d.collection IS NULL OR t.collection IS NULL OR d.value IS NULL OR d.value IS DISTINCT FROM t.value
