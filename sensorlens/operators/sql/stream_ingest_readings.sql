-- Distinct observations with their first delivery time and weekly chunk.
SELECT reading_id, station_id, sensor_id, observed_at, value, unit, min(loaded_at) AS first_loaded_at, (TIMESTAMP '1970-01-01' + to_microseconds((floor(date_diff('microsecond', TIMESTAMP '1970-01-01', observed_at) / 604800000000.0) * 604800000000)::BIGINT)) AS chunk_start
FROM readings GROUP BY reading_id, station_id, sensor_id, observed_at, value, unit
