WITH h AS (
  SELECT station_id, sensor_id, date_trunc('hour', observed_at) AS hour, avg(value) AS value, count(*) AS n
  FROM (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
  WHERE value BETWEEN 0 AND 40 AND observed_at >= '2025-01-01' AND observed_at < '2025-11-01' GROUP BY ALL),
g AS (
  SELECT station_id, sensor_id, unnest(hours) AS hour FROM (
    SELECT station_id, sensor_id, generate_series(min(hour), max(hour), INTERVAL 1 HOUR) AS hours FROM h GROUP BY station_id, sensor_id)),
f AS (
  SELECT g.*, h.value, coalesce(h.n, 0) AS n,
    max(CASE WHEN h.n > 0 THEN g.hour END) OVER (PARTITION BY g.station_id, g.sensor_id ORDER BY g.hour) AS a,
    min(CASE WHEN h.n > 0 THEN g.hour END) OVER (
      PARTITION BY g.station_id, g.sensor_id ORDER BY g.hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
  FROM g LEFT JOIN h USING (station_id, sensor_id, hour))
SELECT f.station_id, f.sensor_id, f.hour,
  CASE WHEN f.n > 0 THEN f.value WHEN b - a <= INTERVAL 4 HOUR
    THEN x.value + (y.value - x.value) * epoch(f.hour - a) / epoch(b - a) END AS value,
  CASE WHEN f.n > 0 THEN 'measured' WHEN b - a <= INTERVAL 4 HOUR THEN 'filled' ELSE 'missing' END AS source, f.n AS observations
FROM f JOIN h x ON x.station_id = f.station_id AND x.sensor_id = f.sensor_id AND x.hour = a
JOIN h y ON y.station_id = f.station_id AND y.sensor_id = f.sensor_id AND y.hour = b
