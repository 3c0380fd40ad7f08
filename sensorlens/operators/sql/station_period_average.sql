-- Mean and count per station in May 2025, warmest first.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT o.station_id, s.station_name, round_even((avg(o.value))::DECIMAL(38, 9), 2)::DOUBLE AS mean_value, count(*) AS readings
FROM obs o LEFT JOIN stations s USING (station_id)
WHERE o.observed_at >= TIMESTAMP '2025-05-01' AND o.observed_at < TIMESTAMP '2025-06-01' AND o.value IS NOT NULL
GROUP BY o.station_id, s.station_name
