-- Every station with its municipality, zone and department.
SELECT s.station_id, s.station_name, m.municipality_id, m.municipality_name, z.zone_id, z.zone_name,
       d.department_id, d.department_name
FROM stations s JOIN municipalities m USING (municipality_id) JOIN zones z ON z.zone_id = m.zone_id
JOIN departments d ON d.department_id = m.department_id
