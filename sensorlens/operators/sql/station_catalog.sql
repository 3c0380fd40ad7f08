-- Stations with municipality, department and coordinates.
SELECT s.station_id, s.station_name, m.municipality_name, d.department_name, s.latitude, s.longitude
FROM stations s JOIN municipalities m USING (municipality_id) JOIN departments d ON d.department_id = m.department_id
