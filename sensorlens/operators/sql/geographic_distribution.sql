-- Municipalities and stations per department and zone, empty departments kept.
WITH pairs AS (
    SELECT m.department_id, m.zone_id, count(DISTINCT m.municipality_id) AS municipalities,
           count(DISTINCT s.station_id) AS stations
    FROM municipalities m LEFT JOIN stations s USING (municipality_id)
    GROUP BY m.department_id, m.zone_id
)
SELECT d.department_id, d.department_name, p.zone_id, z.zone_name, p.municipalities::BIGINT AS municipalities,
       p.stations::BIGINT AS stations
FROM pairs p JOIN departments d USING (department_id) LEFT JOIN zones z ON z.zone_id = p.zone_id
UNION ALL
SELECT d.department_id, d.department_name, NULL, NULL, 0, 0 FROM departments d
WHERE d.department_id NOT IN (SELECT department_id FROM municipalities)
