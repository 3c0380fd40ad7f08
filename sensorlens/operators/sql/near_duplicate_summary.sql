-- Near-duplicate pairs per station.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
p AS (
    SELECT station_id, sensor_id, observed_at, value,
           lead(observed_at) OVER w AS next_at, lead(value) OVER w AS next_value
    FROM obs WINDOW w AS (PARTITION BY station_id, sensor_id ORDER BY observed_at, value NULLS LAST, reading_id, unit)
),
nd AS (
    SELECT station_id, sensor_id, observed_at AS first_at, next_at AS second_at, value,
           round(((date_diff('microsecond', observed_at, next_at) / 1e6))::DECIMAL(38, 9), 2)::DOUBLE AS diff_seconds
    FROM p WHERE value IS NOT NULL AND value = next_value AND (date_diff('microsecond', observed_at, next_at) / 1e6) > 0
         AND (date_diff('microsecond', observed_at, next_at) / 1e6) <= 60
)
SELECT nd.station_id, s.station_name, count(*) AS pairs, min(diff_seconds) AS min_diff_seconds,
       max(diff_seconds) AS max_diff_seconds, avg(diff_seconds) AS mean_diff_seconds
FROM nd LEFT JOIN stations s USING (station_id) GROUP BY nd.station_id, s.station_name
