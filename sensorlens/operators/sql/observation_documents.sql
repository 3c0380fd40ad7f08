-- Observation documents with embedded station and sensor names.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT lower(lpad(hex(o.reading_id), 24, '0')) AS doc_id, o.observed_at, o.value, o.unit, o.station_id, s.station_name,
       o.sensor_id, se.sensor_name
FROM obs o LEFT JOIN stations s USING (station_id) LEFT JOIN sensors se USING (sensor_id)
