-- Readings of sensors 0137 and 0142 at equal times; those that are late or without a partner stand alone.
WITH o AS (SELECT reading_id, station_id, sensor_id, observed_at, value, min(loaded_at) > observed_at + INTERVAL 7 DAY AS late
           FROM readings GROUP BY reading_id, station_id, sensor_id, observed_at, value),
k AS (SELECT *, CASE WHEN NOT late THEN station_id END AS pair_key FROM o),
a AS (SELECT * FROM k WHERE sensor_id = '0137'),
b AS (SELECT * FROM k WHERE sensor_id = '0142')
SELECT coalesce(a.station_id, b.station_id) AS station_id, coalesce(a.observed_at, b.observed_at) AS observed_at,
       a.reading_id AS first_reading_id, a.value AS first_value, b.reading_id AS second_reading_id, b.value AS second_value,
       b.value - a.value AS difference, coalesce(a.late, b.late) AS late
FROM a FULL JOIN b ON a.pair_key = b.pair_key AND a.observed_at = b.observed_at
