-- Day means per series; days without one take the median of what stations within 50 km suggest.
WITH o AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings
           WHERE value BETWEEN 0 AND 40 AND station_id IN (SELECT station_id FROM stations)
             AND observed_at >= TIMESTAMP '2025-01-01' AND observed_at < TIMESTAMP '2025-11-01'),
d AS (SELECT station_id, sensor_id, observed_at::DATE AS day, avg(value) AS mean FROM o GROUP BY ALL),
n AS (SELECT x.station_id, y.station_id AS other FROM stations x JOIN stations y ON x.station_id <> y.station_id
      WHERE 6371 * 2 * asin(sqrt(least(1, sin(radians(y.latitude - x.latitude) / 2) ^ 2
            + cos(radians(x.latitude)) * cos(radians(y.latitude)) * sin(radians(y.longitude - x.longitude) / 2) ^ 2))) <= 50),
f AS (SELECT a.station_id, a.sensor_id, n.other, avg(a.mean - b.mean) AS shift
      FROM d a JOIN n ON n.station_id = a.station_id
      JOIN d b ON b.station_id = n.other AND b.sensor_id = a.sensor_id AND b.day = a.day GROUP BY ALL),
s AS (SELECT f.station_id, f.sensor_id, b.day, quantile_cont(b.mean + f.shift, 0.5) AS estimate, count(*) AS suggestions
      FROM f JOIN d b ON b.station_id = f.other AND b.sensor_id = f.sensor_id GROUP BY ALL),
g AS (SELECT station_id, sensor_id, unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-10-31', INTERVAL 1 DAY))::DATE AS day
      FROM (SELECT DISTINCT station_id, sensor_id FROM d))
SELECT station_id, sensor_id, day, coalesce(mean, estimate) AS temperature,
       CASE WHEN mean IS NOT NULL THEN 'measured' WHEN estimate IS NOT NULL THEN 'estimated' ELSE 'missing' END AS source,
       CASE WHEN mean IS NULL THEN coalesce(suggestions, 0) ELSE 0 END AS neighbours
FROM g LEFT JOIN d USING (station_id, sensor_id, day) LEFT JOIN s USING (station_id, sensor_id, day)
