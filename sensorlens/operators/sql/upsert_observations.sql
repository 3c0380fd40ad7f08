-- Latest delivery per reading id, with first and last delivery time.
SELECT reading_id, arg_max(station_id, loaded_at) AS station_id, arg_max(sensor_id, loaded_at) AS sensor_id,
       arg_max(observed_at, loaded_at) AS observed_at, arg_max_null(value, loaded_at) AS value,
       arg_max_null(unit, loaded_at) AS unit, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM readings GROUP BY reading_id
