-- Observations, stations and share per hour of 2025, all hours shown.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
y AS (SELECT * FROM obs WHERE observed_at >= TIMESTAMP '2025-01-01' AND observed_at < TIMESTAMP '2026-01-01'),
h AS (SELECT hour(observed_at) AS hour, count(*) AS c, count(DISTINCT station_id) AS s FROM y GROUP BY 1)
SELECT g.hour::INT AS hour, coalesce(h.c, 0) AS observations, coalesce(h.s, 0) AS stations,
       CASE WHEN (SELECT count(*) FROM y) > 0 THEN round((100.0 * coalesce(h.c, 0) / (SELECT count(*) FROM y))::DECIMAL(38, 9), 2)::DOUBLE END AS share_pct
FROM range(0, 24) g(hour) LEFT JOIN h ON h.hour = g.hour
