-- Weekly chunks that end after 2025-06-01.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
c AS (SELECT *, (TIMESTAMP '1970-01-01' + to_microseconds((floor(date_diff('microsecond', TIMESTAMP '1970-01-01', observed_at) / 604800000000.0) * 604800000000)::BIGINT)) AS chunk_start FROM obs WHERE observed_at < TIMESTAMP '2025-11-01')
SELECT * FROM c WHERE chunk_start + INTERVAL 7 DAY > TIMESTAMP '2025-06-01'
