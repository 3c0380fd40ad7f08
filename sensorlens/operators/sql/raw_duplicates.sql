-- Repeated raw export groups with more than one valued row.
SELECT station_code, sensor_code, observed_value, station_name, municipality_name, zone_name, unit, observed_at,
       count(observed_value) AS total
FROM raw_export
GROUP BY station_code, sensor_code, observed_value, station_name, municipality_name, zone_name, unit, observed_at
HAVING count(observed_value) > 1
