WITH arrivals AS (
  SELECT reading_id, station_id, sensor_id, observed_at, value, unit, min(loaded_at) AS arrived
  FROM readings
  GROUP BY ALL
), judged AS (
  SELECT *, CASE
    WHEN value IS NULL OR isnan(value) OR unit IS NULL THEN 'incomplete'
    WHEN NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = a.station_id)
      OR NOT EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = a.sensor_id) THEN 'orphan'
    WHEN observed_at >= TIMESTAMP '2025-11-01' THEN 'after_period'
    WHEN value NOT BETWEEN 0 AND 40 THEN 'implausible'
    ELSE 'kept' END AS own
  FROM arrivals a
)
SELECT reading_id, station_id, sensor_id, observed_at, value, unit,
  CASE WHEN own = 'kept' AND row_number() OVER (
    PARTITION BY station_id, sensor_id, observed_at, own ORDER BY arrived, reading_id
  ) > 1 THEN 'conflict' ELSE own END AS verdict
FROM judged
