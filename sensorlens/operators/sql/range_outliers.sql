-- Readings outside the absolute (0..40) or normal (5..35) range, first broken range as label.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT o.reading_id, o.station_id, s.station_name, o.sensor_id, se.sensor_name, o.observed_at, o.value,
       CASE WHEN o.value < 0 THEN 'below_absolute' WHEN o.value > 40 THEN 'above_absolute'
            WHEN o.value < 5 THEN 'below_normal' ELSE 'above_normal' END AS label
FROM obs o LEFT JOIN stations s USING (station_id) LEFT JOIN sensors se USING (sensor_id)
WHERE o.value < 5 OR o.value > 35
