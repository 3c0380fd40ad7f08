-- Each distinct (reading, station) of a known station with its location.
SELECT r.reading_id, s.station_id, s.station_name, m.municipality_id, m.municipality_name, z.zone_id, z.zone_name,
       d.department_id, d.department_name
FROM (SELECT DISTINCT reading_id, station_id FROM readings) r JOIN stations s USING (station_id)
LEFT JOIN municipalities m ON m.municipality_id = s.municipality_id
LEFT JOIN zones z ON z.zone_id = m.zone_id LEFT JOIN departments d ON d.department_id = m.department_id
