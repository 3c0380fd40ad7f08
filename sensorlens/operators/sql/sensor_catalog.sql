-- Sensors by name.
SELECT sensor_id, sensor_name FROM sensors
