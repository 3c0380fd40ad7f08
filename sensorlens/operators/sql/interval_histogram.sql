-- Equal-width histogram of sampling intervals up to three hours.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
steps AS (
    SELECT station_id, sensor_id,
           (date_diff('microsecond', lag(observed_at) OVER (PARTITION BY station_id, sensor_id ORDER BY observed_at), observed_at) / 1e6) / 60.0 AS minutes
    FROM obs
),
iv AS (SELECT * FROM steps WHERE minutes > 0 AND minutes <= 180),
b AS (SELECT min(minutes) AS lo, max(minutes) AS hi, (max(minutes) - min(minutes)) / 50.0 AS w FROM iv),
binned AS (
    SELECT CASE WHEN b.w > 0 THEN least(floor((minutes - b.lo) / b.w)::INT + 1, 50) ELSE 1 END AS bin
    FROM iv, b
),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin)
SELECT g.bin::INT AS bin, b.lo + (g.bin - 1) * b.w AS lower, b.lo + g.bin * b.w AS upper, coalesce(c.c, 0) AS count
FROM range(1, 51) g(bin) CROSS JOIN b LEFT JOIN counts c ON c.bin = g.bin
