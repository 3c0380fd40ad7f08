-- The five latest observations per station.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC, sensor_id, value NULLS LAST, reading_id, unit) AS rank FROM obs)
SELECT station_id, rank::INT AS rank, reading_id, sensor_id, observed_at, value, unit FROM r WHERE rank <= 5
